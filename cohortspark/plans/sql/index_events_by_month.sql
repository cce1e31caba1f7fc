WITH @index_events@
SELECT site, CAST(year(index_date) AS INT) AS year, CAST(month(index_date) AS INT) AS month, count(*) AS n_patients
FROM idx GROUP BY ALL
