SELECT site, syn_pt_id, index_date, index_type, index_result FROM (
SELECT l.site, l.site || '_' || l.patid AS syn_pt_id, l.patid, l.result_date AS index_date,
       'lab' AS index_type,
       CASE WHEN l.result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE') THEN 'positive' ELSE 'negative' END
           AS index_result,
       CAST(NULL AS VARCHAR) AS enc_type
FROM lab_result_cm l
WHERE l.patid IS NOT NULL
  AND l.lab_loinc IN (SELECT concept_code FROM covid_tests)
) labs
