WITH @index_events@, @pasc@, @charlson@,
onsets AS (SELECT syn_pt_id, count(*) AS n, min(days_incidence) AS first_days FROM pasc_new GROUP BY syn_pt_id)
SELECT i.site, i.syn_pt_id, i.index_date, i.index_type, c.CCI_score,
       coalesce(o.n, 0) AS n_new_categories, CAST(o.first_days AS INTEGER) AS first_onset_days,
       p.pasc_yn, p.subphenotype_name
FROM idx i
JOIN cci_all c ON c.syn_pt_id = i.syn_pt_id
JOIN pasc_pts p ON p.syn_pt_id = i.syn_pt_id
LEFT JOIN onsets o ON o.syn_pt_id = i.syn_pt_id
