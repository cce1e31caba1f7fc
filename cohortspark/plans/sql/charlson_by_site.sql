WITH @index_events@, @charlson@,
banded AS (SELECT i.site, c.CCI_category FROM idx i JOIN cci_all c ON c.syn_pt_id = i.syn_pt_id)
SELECT site, CCI_category, count(*) AS n_patients,
       CAST(count(*) AS DOUBLE) / max(n_site) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY site) AS n_site FROM banded) b
GROUP BY site, CCI_category
