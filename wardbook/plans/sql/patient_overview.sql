SELECT
    id AS patient_id,
    age_group,
    (SELECT count(*) FROM {{ view_visits }} v WHERE v.patient_id = patient.id) AS visits,
    (SELECT count(*) FROM {{ view_admissions }} v WHERE v.patient_id = patient.id) AS admissions,
    (SELECT coalesce(sum(length_of_stay), 0)::BIGINT FROM {{ view_admissions }} v WHERE v.patient_id = patient.id)
        AS stay_days,
    (SELECT count(*) FROM {{ view_appointments }} v WHERE v.patient_id = patient.id AND appointment_status = 'No Show')
        AS no_shows,
    (SELECT coalesce(sum(net_amount), 0) FROM {{ view_revenue_lines }} v WHERE v.patient_id = patient.id)
        AS net_revenue,
    (SELECT coalesce(sum(total_to_collect), 0) FROM {{ view_amount_to_collect }} v WHERE v.patient_id = patient.id)
        AS to_collect,
    (SELECT coalesce(sum(cash), 0) FROM {{ account_entries }} v WHERE v.patient_id = patient.id) AS collected
FROM {{ view_patients }} patient
