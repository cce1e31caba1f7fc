WITH cm_rep AS (
    SELECT line_no AS priority, category, dx_type, dx, score,
           CASE WHEN length(c2) > 3 THEN substr(c2, 1, 3) || '.' || substr(c2, 4) ELSE c2 END AS dx_clean
    FROM (
        SELECT *, CASE WHEN dx_type = 'I9' AND length(c1) = 2 THEN '0' || c1 ELSE c1 END AS c2
        FROM (SELECT *, replace(dx, ' ', '') AS c1 FROM charlson_mapping) stripped
    ) padded
)
SELECT priority, category, dx_type, dx, score, dx_clean FROM cm_rep
