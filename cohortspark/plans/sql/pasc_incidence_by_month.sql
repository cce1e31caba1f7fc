WITH @index_events@, @pasc@
SELECT ccsr_category, year_incidence, month_incidence, count(*) AS n_patients
FROM pasc_new
GROUP BY ccsr_category, year_incidence, month_incidence
