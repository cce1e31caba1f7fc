WITH @index_events@
, first_any AS (SELECT syn_pt_id, min(index_date) AS first_date FROM ia_rows GROUP BY syn_pt_id)
, delays AS (
    SELECT i.site, i.index_type, datediff('day', f.first_date, i.index_date) AS delay_days
    FROM idx i JOIN first_any f ON f.syn_pt_id = i.syn_pt_id
)
SELECT site, index_type,
       count(*) AS n_patients,
       count(*) FILTER (WHERE delay_days > 0) AS n_delayed,
       avg(delay_days) AS mean_delay_days,
       max(delay_days) AS max_delay_days
FROM delays GROUP BY site, index_type
