WITH RECURSIVE @index_events@
, evidence AS (
    SELECT DISTINCT r.syn_pt_id, r.index_date
    FROM ia_rows r
    JOIN idx i ON i.syn_pt_id = r.syn_pt_id
    WHERE (r.index_type = 'lab' AND r.index_result = 'positive') OR r.index_type = 'covid_dx'
),
starts AS (
    SELECT syn_pt_id, 1 AS episode, min(index_date) AS start_date FROM evidence GROUP BY syn_pt_id
    UNION ALL
    SELECT s.syn_pt_id, s.episode + 1,
           (SELECT min(e.index_date) FROM evidence e WHERE e.syn_pt_id = s.syn_pt_id AND e.index_date >= s.start_date + 90)
    FROM starts s
    WHERE EXISTS (SELECT 1 FROM evidence e WHERE e.syn_pt_id = s.syn_pt_id AND e.index_date >= s.start_date + 90)
)
SELECT s.syn_pt_id, s.episode, s.start_date, max(e.index_date) AS end_date, count(*) AS n_days
FROM starts s
JOIN evidence e ON e.syn_pt_id = s.syn_pt_id AND e.index_date >= s.start_date AND e.index_date < s.start_date + 90
GROUP BY s.syn_pt_id, s.episode, s.start_date
