WITH @index_events@, @pasc@
SELECT syn_pt_id, subphenotype_name, subphenotype_days, subphenotype_interval
FROM pasc_pts
WHERE subphenotype_name IS NOT NULL
