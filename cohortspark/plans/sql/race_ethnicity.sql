WITH @demographics@
SELECT site, syn_pt_id, race, hispanic, race_ethnicity FROM demo_full
