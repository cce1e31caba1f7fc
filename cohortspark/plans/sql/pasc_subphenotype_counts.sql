WITH @index_events@, @pasc@,
named AS (SELECT * FROM pasc_pts WHERE subphenotype_name IS NOT NULL)
SELECT subphenotype_name, subphenotype_interval, count(*) AS n_patients
FROM named GROUP BY subphenotype_name, subphenotype_interval
UNION ALL
SELECT subphenotype_name, 'All', count(*) FROM named GROUP BY subphenotype_name
