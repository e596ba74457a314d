WITH layout (source_table, required, optional) AS (
    VALUES
        (
            'patient_statement',
            ['patient_id', 'patient_type_id', 'encounter_id', 'status', 'created_date'],
            ['issue_date', 'discharge_date']
        ),
        (
            'bill_services',
            ['statement_id', 'encounter_id', 'patient_id', 'net_amount', 'discount_amt', 'status', 'created_date'],
            ['staff_id', 'section_id', 'action_id', 'payer_id']
        ),
        (
            'admissions',
            ['patient_id'],
            ['section_id', 'bed_id', 'admission_doctor', 'dealing_type', 'status', 'admission_date', 'discharge_date']
        ),
        ('appointments', ['resource_id', 'status', 'appointment_date'], ['patient_id', 'gender_id'])
), changes AS (
    SELECT *, count(*) AS copies, if(json_valid(payload), payload, NULL)::JSON AS body FROM change_feed GROUP BY ALL
), fields AS (
    SELECT *, json_type(body, '$.' || name) AS json_kind, body ->> ('$.' || name) AS text
    FROM (SELECT *, unnest(required || optional) AS name FROM changes JOIN layout USING (source_table))
), judged AS (
    SELECT
        change_id,
        bool_or(json_kind <> 'NULL' AND NOT CASE
            WHEN name LIKE '%_date' THEN
                json_kind = 'VARCHAR' AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                AND text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            WHEN name IN ('net_amount', 'discount_amt') THEN
                json_kind = 'VARCHAR' AND text SIMILAR TO '-?0*\d{1,10}\.\d\d'
            WHEN name IN ('status', 'patient_type_id', 'dealing_type', 'gender_id') THEN
                json_kind LIKE '%BIGINT' AND try_cast(text AS INTEGER) IS NOT NULL
            ELSE json_kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
        END) AS mistyped,
        bool_or(
            name IN required AND text IS NULL
            AND NOT (json_kind IS NULL AND source_table = 'bill_services' AND name IN ('discount_amt', 'status'))
        ) AS incomplete
    FROM fields
    GROUP BY change_id
)
SELECT
    changes.*,
    CASE
        WHEN source_table NOT IN (SELECT source_table FROM layout) THEN 'unknown_table'
        WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
        WHEN op = 'D' THEN 'ok'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN mistyped THEN 'bad_value'
        WHEN incomplete THEN 'missing_required'
        ELSE 'ok'
    END AS verdict
FROM changes LEFT JOIN judged USING (change_id)
