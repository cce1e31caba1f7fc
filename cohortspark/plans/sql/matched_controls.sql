WITH @index_events@, @demographics@, @matched@
SELECT case_id, control_id, site, sex, age_group, case_index_date, control_index_date FROM pairs
