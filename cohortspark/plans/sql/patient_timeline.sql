WITH @index_events@
, dx AS (
    SELECT site, patid, admit_date AS day,
           list(struct_pack(diagnosisid, dx, enc_type) ORDER BY diagnosisid) AS records
    FROM (SELECT DISTINCT site, patid, admit_date, diagnosisid, dx, enc_type FROM diagnosis) d
    GROUP BY site, patid, admit_date
),
lab AS (
    SELECT site, patid, result_date AS day,
           list(struct_pack(lab_result_cm_id, lab_loinc, result_qual, result_num, result_unit) ORDER BY lab_result_cm_id)
               AS records
    FROM (SELECT DISTINCT site, patid, result_date, lab_result_cm_id, lab_loinc, result_qual, result_num, result_unit
          FROM lab_result_cm) l
    GROUP BY site, patid, result_date
),
rx AS (
    SELECT site, patid, day,
           list(struct_pack(prescribingid, rxnorm_cui, raw_rx_med_name, rx_days_supply) ORDER BY prescribingid) AS records
    FROM (SELECT DISTINCT site, patid, prescribingid, rxnorm_cui, raw_rx_med_name, rx_days_supply,
                 CASE WHEN regexp_matches(rx_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                      THEN CAST(try_strptime(substr(rx_start_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
          FROM prescribing) p
    GROUP BY site, patid, day
),
days AS (
    SELECT site, patid, day FROM dx UNION SELECT site, patid, day FROM lab UNION SELECT site, patid, day FROM rx
)
SELECT i.syn_pt_id, d.day AS event_date, CAST(d.day - i.index_date AS INTEGER) AS days_from_index,
       coalesce(dx.records, []) AS diagnoses, coalesce(lab.records, []) AS labs, coalesce(rx.records, []) AS prescriptions
FROM days d
JOIN idx i ON i.site = d.site AND i.patid = d.patid
LEFT JOIN dx ON dx.site = d.site AND dx.patid = d.patid AND dx.day = d.day
LEFT JOIN lab ON lab.site = d.site AND lab.patid = d.patid AND lab.day = d.day
LEFT JOIN rx ON rx.site = d.site AND rx.patid = d.patid AND rx.day = d.day
WHERE d.day IS NOT NULL
