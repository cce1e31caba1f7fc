SELECT l.site, l.site || '_' || l.patid AS syn_pt_id, l.patid, l.result_date AS index_date,
       'lab' AS index_type,
       CASE WHEN l.result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE') THEN 'positive' ELSE 'negative' END
           AS index_result,
       CAST(NULL AS VARCHAR) AS enc_type
FROM lab_result_cm l
WHERE l.patid IS NOT NULL
  AND l.lab_loinc IN (SELECT concept_code FROM covid_tests WHERE type = 'Ag')
UNION ALL
SELECT d.site, d.site || '_' || d.patid AS syn_pt_id, d.patid, d.admit_date AS index_date,
       'covid_dx' AS index_type, CAST(NULL AS VARCHAR) AS index_result, d.enc_type
FROM diagnosis d
WHERE d.patid IS NOT NULL
  AND d.dx IN (SELECT code FROM code_sets WHERE set_name = 'covid_dx')
UNION ALL
SELECT site, syn_pt_id, patid, index_date, 'paxlovid' AS index_type, CAST(NULL AS VARCHAR) AS index_result,
       CAST(NULL AS VARCHAR) AS enc_type
FROM (
    SELECT p.site, p.site || '_' || p.patid AS syn_pt_id, p.patid,
           CASE WHEN regexp_matches(p.rx_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                THEN CAST(try_strptime(substr(p.rx_start_date, 1, 10), '%Y-%m-%d') AS DATE) END AS index_date
    FROM prescribing p
    WHERE p.patid IS NOT NULL
      AND p.rxnorm_cui IN (SELECT code FROM code_sets WHERE set_name = 'paxlovid')
) rx
WHERE index_date >= DATE '2020-03-01'
