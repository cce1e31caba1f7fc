WITH @index_events@, @pasc@
, per_site AS (SELECT site, count(*) AS n_index FROM idx GROUP BY site)
SELECT n.site, n.ccsr_category, count(*) AS n_patients, max(p.n_index) AS n_index,
       CAST(count(*) AS DOUBLE) / max(p.n_index) AS share
FROM pasc_new n
JOIN per_site p ON p.site = n.site
GROUP BY n.site, n.ccsr_category
