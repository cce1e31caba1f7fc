SELECT site, count(*) AS n_rows, count(DISTINCT site || '_' || patid) AS n_patients
FROM diagnosis GROUP BY site
