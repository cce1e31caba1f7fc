WITH @index_events@, @pasc@
, legacy_status AS (
    SELECT syn_pt_id, ccsr_category, min_days,
           CAST(CASE WHEN min_days > 30 THEN 1 WHEN min_days < -7 THEN -1 ELSE 0 END AS INTEGER) AS status
    FROM legacy
)
SELECT coalesce(n.syn_pt_id, l.syn_pt_id) AS syn_pt_id, coalesce(n.ccsr_category, l.ccsr_category) AS ccsr_category,
       n.syn_pt_id IS NOT NULL AS current_onset, l.status AS legacy_status, l.min_days AS legacy_min_days
FROM pasc_new n
FULL OUTER JOIN legacy_status l ON n.syn_pt_id = l.syn_pt_id AND n.ccsr_category = l.ccsr_category
WHERE (n.syn_pt_id IS NOT NULL) <> coalesce(l.status = 1, false)
