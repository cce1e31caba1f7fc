WITH @index_events@, @pasc@
, per_category AS (SELECT ccsr_category, count(*) AS n FROM pasc_new GROUP BY ccsr_category)
SELECT a.ccsr_category AS category_a, b.ccsr_category AS category_b, count(*) AS n_both,
       any_value(na.n) AS n_a, any_value(nb.n) AS n_b,
       count(*) * CAST((SELECT count(*) FROM idx) AS DOUBLE) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM pasc_new a
JOIN pasc_new b ON a.syn_pt_id = b.syn_pt_id AND a.ccsr_category < b.ccsr_category
JOIN per_category na ON na.ccsr_category = a.ccsr_category
JOIN per_category nb ON nb.ccsr_category = b.ccsr_category
GROUP BY a.ccsr_category, b.ccsr_category
