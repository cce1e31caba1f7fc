WITH @index_events@, @charlson@
SELECT syn_pt_id, category, score FROM cci_cats
