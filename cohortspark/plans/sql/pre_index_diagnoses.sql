WITH @index_events@
SELECT DISTINCT i.syn_pt_id, d.dx
FROM diagnosis d
JOIN idx i ON d.site = i.site AND d.patid = i.patid
WHERE d.dx IS NOT NULL AND d.admit_date <= i.index_date
