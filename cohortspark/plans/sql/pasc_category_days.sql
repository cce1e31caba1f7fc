WITH @index_events@, @pasc@
SELECT syn_pt_id, ccsr_category, min_days FROM legacy
