WITH @index_events@, @pasc@,
banded AS (
  SELECT ccsr_category,
         CASE WHEN days_incidence < 60 THEN '30-59' WHEN days_incidence < 90 THEN '60-89'
              WHEN days_incidence < 120 THEN '90-119' WHEN days_incidence < 150 THEN '120-149' ELSE '150+' END AS onset_interval
  FROM pasc_new)
SELECT ccsr_category, onset_interval, count(*) AS n_patients FROM banded GROUP BY ALL
UNION ALL
SELECT ccsr_category, 'All', count(*) FROM banded GROUP BY ccsr_category
