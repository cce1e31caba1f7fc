pair_people AS (
    SELECT syn_pt_id, min(birth_date) AS birth_date, CASE WHEN count(DISTINCT sex) = 1 THEN min(sex) END AS sex,
           CASE WHEN count(DISTINCT race_ethnicity) = 1 THEN min(race_ethnicity) END AS race_ethnicity
    FROM demo_labels
    GROUP BY syn_pt_id
),
pair_controls AS (
    SELECT site, patid, site || '_' || patid AS syn_pt_id,
           min(CASE WHEN index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30' THEN index_date END) AS index_date
    FROM index_all
    WHERE patid IS NOT NULL
    GROUP BY site, patid
    HAVING bool_and(coalesce(index_type = 'lab' AND index_result = 'negative', false))
),
pair_groups AS (
    SELECT site, patid, syn_pt_id, index_date, true AS is_case FROM idx
    UNION ALL
    SELECT site, patid, syn_pt_id, index_date, false FROM pair_controls WHERE index_date IS NOT NULL
),
pair_aged AS (
    SELECT g.*, p.sex, p.race_ethnicity,
           round_even(datediff('day', p.birth_date, g.index_date) / 365.2425, 0) AS age
    FROM pair_groups g
    LEFT JOIN pair_people p ON p.syn_pt_id = g.syn_pt_id
),
pair_traits AS (
    SELECT *, CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age = 0 THEN '<1' WHEN age <= 4 THEN '1-4'
                   WHEN age <= 9 THEN '5-9' WHEN age <= 15 THEN '10-15' WHEN age <= 20 THEN '16-20'
                   WHEN age <= 35 THEN '21-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
                   WHEN age <= 65 THEN '56-65' ELSE '66+' END AS age_group
    FROM pair_aged
),
pair_numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY site, sex, age_group, date_trunc('month', index_date), is_case ORDER BY index_date, syn_pt_id) AS n
    FROM pair_traits
    WHERE sex IS NOT NULL AND age_group <> 'unknown'
),
pairs AS (
    SELECT a.site, a.sex, a.age_group, a.syn_pt_id AS case_id, b.syn_pt_id AS control_id,
           a.patid AS case_patid, b.patid AS control_patid,
           a.index_date AS case_index_date, b.index_date AS control_index_date
    FROM pair_numbered a
    JOIN pair_numbered b
      ON a.is_case AND NOT b.is_case AND a.site = b.site AND a.sex = b.sex AND a.age_group = b.age_group AND a.n = b.n
     AND date_trunc('month', a.index_date) = date_trunc('month', b.index_date)
)
