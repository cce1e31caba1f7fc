WITH @index_events@, @pasc@, @demographics@, @flat_file@
, base AS (SELECT DISTINCT sex AS k, syn_pt_id, pasc_yn FROM flat WHERE sex IS NOT NULL)
SELECT k AS sex,
       count(DISTINCT CASE WHEN pasc_yn = 0 THEN syn_pt_id END) AS n_pasc_0,
       count(DISTINCT CASE WHEN pasc_yn = 1 THEN syn_pt_id END) AS n_pasc_1,
       count(DISTINCT syn_pt_id) AS n_all
FROM base GROUP BY k
UNION ALL
SELECT 'All',
       count(DISTINCT CASE WHEN pasc_yn = 0 THEN syn_pt_id END),
       count(DISTINCT CASE WHEN pasc_yn = 1 THEN syn_pt_id END),
       count(DISTINCT syn_pt_id)
FROM base
