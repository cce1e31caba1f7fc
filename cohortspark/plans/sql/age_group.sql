WITH @demographics@
SELECT site, syn_pt_id, birth_date, age_as_of_today, age_as_of_today_group FROM demo_full
