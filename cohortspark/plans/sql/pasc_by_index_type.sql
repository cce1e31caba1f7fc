WITH @index_events@, @pasc@, joined AS (
    SELECT p.syn_pt_id, p.pasc_yn, i.index_type FROM pasc_pts p JOIN idx i ON i.syn_pt_id = p.syn_pt_id
)
, base AS (SELECT DISTINCT index_type AS k, syn_pt_id, pasc_yn FROM joined WHERE index_type IS NOT NULL)
SELECT k AS index_type,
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
