WITH @index_events@
SELECT site, index_type, index_result, enc_type, count(*) AS n_patients
FROM idx GROUP BY site, index_type, index_result, enc_type
