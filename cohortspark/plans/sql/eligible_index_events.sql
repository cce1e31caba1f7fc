WITH @index_events@
SELECT site, syn_pt_id, index_date, index_type, index_result, enc_type FROM ia_eligible
