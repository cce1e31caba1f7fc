WITH @index_events@, @pasc@
, patients AS (
    SELECT CAST(DATE '2022-07-30' - i.index_date AS INTEGER) AS followed, o.onset
    FROM idx i
    LEFT JOIN (SELECT syn_pt_id, min(days_incidence) AS onset FROM pasc_new GROUP BY syn_pt_id) o
        ON o.syn_pt_id = i.syn_pt_id
),
daily AS (
    SELECT CAST(t.day AS INTEGER) AS day,
           count(*) FILTER (WHERE p.followed >= t.day AND (p.onset IS NULL OR p.onset >= t.day)) AS n_at_risk,
           count(*) FILTER (WHERE p.onset = t.day) AS n_onsets
    FROM range(31, 181) t(day)
    LEFT JOIN patients p ON true
    GROUP BY t.day
)
SELECT day, n_at_risk, n_onsets,
       1 - product(CASE WHEN n_at_risk = 0 THEN 1 ELSE 1 - n_onsets / n_at_risk END) OVER (ORDER BY day)
           AS cumulative_incidence
FROM daily
