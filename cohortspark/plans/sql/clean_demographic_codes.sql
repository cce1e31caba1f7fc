WITH @demographics@
SELECT site, syn_pt_id, sex, race, hispanic FROM demo_full
