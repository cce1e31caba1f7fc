WITH @demographics@
SELECT site, syn_pt_id, birth_date, sex, race, hispanic, race_ethnicity, age_as_of_today, age_as_of_today_group
FROM demo_full
