WITH @index_events@, @pasc@
SELECT syn_pt_id, index_date, pasc_yn, subphenotype_name, subphenotype_days, subphenotype_interval
FROM pasc_pts
