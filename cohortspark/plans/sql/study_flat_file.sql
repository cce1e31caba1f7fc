WITH @index_events@, @pasc@, @demographics@, @flat_file@
SELECT site, syn_pt_id, index_date, sex, race_ethnicity, birth_date, age_as_of_today, age_as_of_today_group,
       age_as_of_index, age_as_of_index_group, pasc_yn, subphenotype_name
FROM flat
