WITH @index_events@, @charlson@
SELECT syn_pt_id, CCI_score, CCI_category FROM cci_all
