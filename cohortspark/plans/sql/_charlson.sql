cm_weights AS (
    SELECT category, arg_max(score, line_no) AS weight
    FROM charlson_mapping
    GROUP BY category
),
pre AS (
    SELECT DISTINCT i.site, i.patid, i.syn_pt_id, d.dx
    FROM diagnosis d
    JOIN idx i ON d.site = i.site AND d.patid = i.patid
    WHERE d.dx IS NOT NULL AND d.admit_date IS NOT NULL AND d.admit_date <= i.index_date
),
pre_match AS (
    SELECT p.syn_pt_id, p.dx, arg_min(m.category, m.line_no) AS category
    FROM pre p
    JOIN charlson_mapping m ON starts_with(p.dx, m.dx_clean)
    GROUP BY p.syn_pt_id, p.dx
),
cci_cats AS (
    SELECT DISTINCT pm.syn_pt_id, pm.category, CAST(w.weight AS INTEGER) AS score
    FROM pre_match pm
    JOIN cm_weights w ON w.category = pm.category
),
cci AS (
    SELECT syn_pt_id, CAST(sum(score) AS INTEGER) AS CCI_score,
           CASE WHEN sum(score) = 0 THEN '0' WHEN sum(score) <= 3 THEN '1-3' ELSE '4+' END AS CCI_category
    FROM cci_cats
    GROUP BY syn_pt_id
),
cci_all AS (
    SELECT i.syn_pt_id, CAST(coalesce(c.CCI_score, 0) AS INTEGER) AS CCI_score,
           coalesce(c.CCI_category, '0') AS CCI_category
    FROM idx i
    LEFT JOIN cci c ON c.syn_pt_id = i.syn_pt_id
)
