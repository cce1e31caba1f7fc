SELECT d.site, d.site || '_' || d.patid AS syn_pt_id, d.patid, d.admit_date AS index_date,
       'covid_dx' AS index_type, CAST(NULL AS VARCHAR) AS index_result, d.enc_type
FROM diagnosis d
WHERE d.patid IS NOT NULL
  AND d.dx IN (SELECT code FROM code_sets WHERE set_name = 'covid_dx')
