SELECT c.dx, arg_min(m.line_no, m.line_no) AS line_no, arg_min(m.category, m.line_no) AS category,
       arg_min(m.score, m.line_no) AS score
FROM (SELECT DISTINCT dx FROM diagnosis WHERE dx IS NOT NULL) c
JOIN charlson_mapping m ON starts_with(c.dx, m.dx_clean)
GROUP BY c.dx
