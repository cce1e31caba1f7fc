SELECT site, count(*) AS n_rows, count(DISTINCT site || '_' || patid) AS n_patients,
       CAST(10 AS INTEGER) AS n_columns, CAST(1 AS INTEGER) AS n_sites
FROM diagnosis GROUP BY site
UNION ALL
SELECT NULL, count(*), count(DISTINCT site || '_' || patid), CAST(10 AS INTEGER), CAST(count(DISTINCT site) AS INTEGER)
FROM diagnosis
