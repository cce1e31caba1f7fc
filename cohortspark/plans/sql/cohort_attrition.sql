WITH @index_events@,
any_pts AS (SELECT DISTINCT site, site || '_' || patid AS syn_pt_id FROM index_all WHERE patid IS NOT NULL),
per_pt AS (
    SELECT a.site, a.syn_pt_id,
           a.syn_pt_id IN (SELECT syn_pt_id FROM ia_rows) AS in_period,
           a.syn_pt_id IN (SELECT syn_pt_id FROM ia_members) AS in_cohort,
           a.syn_pt_id IN (SELECT syn_pt_id FROM idx) AS indexed
    FROM any_pts a
)
SELECT site, count(*) AS n_any, count(*) FILTER (WHERE in_period) AS n_in_period,
       count(*) FILTER (WHERE in_cohort) AS n_cohort, count(*) FILTER (WHERE indexed) AS n_index
FROM per_pt GROUP BY site
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE in_period), count(*) FILTER (WHERE in_cohort),
       count(*) FILTER (WHERE indexed)
FROM per_pt
