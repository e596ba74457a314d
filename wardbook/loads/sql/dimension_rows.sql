SELECT
    MAP {
        'SECTION': 'organization_sections', 'COUNTRY': 'countries', 'HEAR_US': 'sources',
        'PAYER': 'payer', 'FUND': 'funds', 'CLASS': 'classes'
    }[group_code] AS dimension,
    id, title, is_active, NULL::BIGINT AS class_id
FROM codes
WHERE dimension IS NOT NULL
UNION ALL
SELECT
    'rooms', room_id, coalesce(max(room_code), 'R' || repeat('0', 3 - length(room_id::VARCHAR)) || room_id),
    true, max(class_id)
FROM beds
GROUP BY room_id
