WITH @index_events@, cm_rep AS (
    SELECT line_no AS priority, category, dx_type, dx, score,
           CASE WHEN length(c2) > 3 THEN substr(c2, 1, 3) || '.' || substr(c2, 4) ELSE c2 END AS dx_clean
    FROM (
        SELECT *, CASE WHEN dx_type = 'I9' AND length(c1) = 2 THEN '0' || c1 ELSE c1 END AS c2
        FROM (SELECT *, replace(dx, ' ', '') AS c1 FROM charlson_mapping) stripped
    ) padded
),
rep_weights AS (SELECT category, arg_max(score, priority) AS weight FROM cm_rep GROUP BY category),
rep_pre AS (
    SELECT DISTINCT i.syn_pt_id, d.dx
    FROM diagnosis d
    JOIN idx i ON d.site = i.site AND d.patid = i.patid
    WHERE d.dx IS NOT NULL AND d.admit_date <= i.index_date
),
rep_match AS (
    SELECT p.syn_pt_id, p.dx, arg_min(m.category, m.priority) AS category
    FROM rep_pre p JOIN cm_rep m ON starts_with(p.dx, m.dx_clean)
    GROUP BY p.syn_pt_id, p.dx
),
rep_cats AS (
    SELECT DISTINCT r.syn_pt_id, r.category, w.weight AS score
    FROM rep_match r JOIN rep_weights w ON w.category = r.category
)
SELECT syn_pt_id, CAST(sum(score) AS INTEGER) AS CCI_score,
       CASE WHEN sum(score) = 0 THEN '0' WHEN sum(score) <= 3 THEN '1-3' ELSE '4+' END AS CCI_category
FROM rep_cats
GROUP BY syn_pt_id
