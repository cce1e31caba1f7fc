WITH @index_events@, @pasc@
, controls AS (
    SELECT site, patid,
           min(CASE WHEN index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30' THEN index_date END) AS index_date
    FROM index_all
    WHERE patid IS NOT NULL
    GROUP BY site, patid
    HAVING bool_and(coalesce(index_type = 'lab' AND index_result = 'negative', false))
),
control_first AS (
    SELECT c.site, c.patid, f.ccsr_category, min(d.admit_date - c.index_date) AS first_day
    FROM controls c
    JOIN diagnosis d ON d.site = c.site AND d.patid = c.patid
    JOIN defn f ON d.dx = f.i10_code
    WHERE d.admit_date <= DATE '2022-07-30' AND d.admit_date - c.index_date <= 180
      AND NOT (d.admit_date - c.index_date BETWEEN -7 AND 30)
    GROUP BY c.site, c.patid, f.ccsr_category
),
counted AS (
    SELECT f.ccsr_category,
           (SELECT count(*) FROM pasc_new n WHERE n.ccsr_category = f.ccsr_category) AS n_cases_new,
           (SELECT count(*) FROM idx) AS n_cases,
           (SELECT count(*) FROM control_first c WHERE c.ccsr_category = f.ccsr_category AND c.first_day >= 0)
               AS n_controls_new,
           (SELECT count(*) FROM controls WHERE index_date IS NOT NULL) AS n_controls
    FROM (SELECT DISTINCT ccsr_category FROM defn) f
)
SELECT ccsr_category, n_cases_new, n_cases, n_cases_new / nullif(n_cases, 0) AS share_cases,
       n_controls_new, n_controls, n_controls_new / nullif(n_controls, 0) AS share_controls,
       (n_cases_new / nullif(n_cases, 0)) / nullif(n_controls_new / nullif(n_controls, 0), 0) AS risk_ratio
FROM counted
