SELECT site || '_' || patid AS syn_pt_id
FROM index_all
WHERE patid IS NOT NULL AND index_type = 'covid_dx' AND enc_type IN ('AV', 'ED', 'TH', 'OA')
GROUP BY site || '_' || patid
HAVING count(DISTINCT index_date) >= 2
