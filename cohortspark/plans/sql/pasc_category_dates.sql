WITH @index_events@, @pasc@
SELECT syn_pt_id, ccsr_category, first_date FROM legacy
