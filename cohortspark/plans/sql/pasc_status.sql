WITH @index_events@, @pasc@
SELECT syn_pt_id, ccsr_category,
       CAST(CASE WHEN min_days > 30 THEN 1 WHEN min_days < -7 THEN -1 ELSE 0 END AS INTEGER) AS status
FROM legacy
