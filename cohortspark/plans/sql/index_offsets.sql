WITH @index_events@
SELECT DISTINCT i.syn_pt_id, i.index_date, d.dx, d.admit_date,
       CAST(d.admit_date - i.index_date AS INTEGER) AS days_from_index,
       CAST(i.index_date - d.admit_date AS INTEGER) AS index_to_admit
FROM diagnosis d
JOIN idx i ON d.site = i.site AND d.patid = i.patid
WHERE d.admit_date IS NOT NULL
