WITH @index_events@
SELECT syn_pt_id FROM ia_members
