SELECT
    beds.id, beds.section_id, room_id, code,
    if(count(stay.id) > 0, 2, beds.status) AS status,
    coalesce(max(stay.patient_id), beds.patient_id) AS patient_id,
    coalesce(max(stay.id), beds.admission_id) AS admission_id
FROM beds
LEFT JOIN admissions stay ON stay.bed_id = beds.id AND stay.status BETWEEN 1 AND 4
GROUP BY beds.id, beds.section_id, room_id, code, beds.status, beds.patient_id, beds.admission_id
