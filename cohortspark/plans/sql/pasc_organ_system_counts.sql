WITH @index_events@, @pasc@
SELECT s.system, count(DISTINCT n.syn_pt_id) AS n_patients, count(*) AS n_pairs,
       CAST(min(n.days_incidence) AS INTEGER) AS first_days
FROM pasc_new n
LEFT JOIN pasc_systems s ON s.ccsr_category = n.ccsr_category
GROUP BY s.system
