SELECT DISTINCT site || '_' || patid AS syn_pt_id
FROM index_all
WHERE patid IS NOT NULL AND index_type = 'complications'
