WITH @index_events@, @pasc@
SELECT DISTINCT syn_pt_id, ccsr_category, dx, admit_date, d AS days_from_index
FROM coded
WHERE d < -7 OR (d >= 31 AND d <= 180)
