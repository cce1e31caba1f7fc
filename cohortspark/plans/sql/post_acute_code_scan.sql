WITH @index_events@, @demographics@, @matched@
, events AS (
    SELECT site, patid, 'dx' AS kind, dx AS code, admit_date AS day FROM diagnosis
    UNION
    SELECT site, patid, 'rx', rxnorm_cui,
           CASE WHEN regexp_matches(rx_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                THEN CAST(try_strptime(substr(rx_start_date, 1, 10), '%Y-%m-%d') AS DATE) END
    FROM prescribing
),
members AS (
    SELECT case_id, site, case_patid AS patid, case_index_date AS index_date, true AS is_case FROM pairs
    UNION ALL
    SELECT case_id, site, control_patid, control_index_date, false FROM pairs
),
new_codes AS (
    SELECT m.case_id, m.is_case, e.kind, e.code
    FROM members m
    JOIN events e ON e.site = m.site AND e.patid = m.patid
    WHERE e.code <> '' AND e.day <= DATE '2022-07-30' AND e.day - m.index_date <= 180
      AND NOT (e.day - m.index_date BETWEEN -7 AND 30)
    GROUP BY m.case_id, m.is_case, e.kind, e.code
    HAVING min(e.day - m.index_date) > 0
),
counted AS (
    SELECT kind, code, count(*) FILTER (WHERE a AND b) AS n_both, count(*) FILTER (WHERE NOT b) AS n_case_only,
           count(*) FILTER (WHERE NOT a) AS n_control_only
    FROM (SELECT case_id, kind, code, bool_or(is_case) AS a, bool_or(NOT is_case) AS b
          FROM new_codes GROUP BY case_id, kind, code) by_pair
    GROUP BY kind, code
),
tested AS (
    SELECT *, least(1, 2 * list_sum([
               exp(lgamma(n_case_only + n_control_only + 1) - lgamma(i + 1)
                   - lgamma(n_case_only + n_control_only - i + 1) - (n_case_only + n_control_only) * ln(2))
               FOR i IN range(0, least(n_case_only, n_control_only) + 1)])) AS p_value
    FROM counted
),
rated AS (
    SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY round(p_value, 12)) AS rate FROM tested
)
SELECT kind, code, n_both, n_case_only, n_control_only, p_value,
       least(1, min(rate) OVER (ORDER BY round(p_value, 12) DESC)) AS q_value
FROM rated
