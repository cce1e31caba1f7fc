WITH @index_events@, @pasc@
SELECT n.syn_pt_id, n.ccsr_category, n.days_incidence, s.system, s.color
FROM pasc_new n
LEFT JOIN pasc_systems s ON s.ccsr_category = n.ccsr_category
