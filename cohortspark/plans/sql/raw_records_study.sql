WITH index_all AS (
@index_all_rebuilt@
),
@index_events@, @pasc@, @charlson@, @demographics@
, people AS (
    SELECT syn_pt_id, min(birth_date) AS birth_date,
           CASE WHEN count(DISTINCT sex) = 1 THEN min(sex) END AS sex,
           CASE WHEN count(DISTINCT race_ethnicity) = 1 THEN min(race_ethnicity) END AS race_ethnicity
    FROM demo_labels
    GROUP BY syn_pt_id
),
onsets AS (
    SELECT syn_pt_id, count(*) AS n, min(days_incidence) AS first_day FROM pasc_new GROUP BY syn_pt_id
),
aged AS (
    SELECT i.*, p.sex, p.race_ethnicity,
           round_even(datediff('day', p.birth_date, i.index_date) / 365.2425, 0) AS age
    FROM idx i
    LEFT JOIN people p ON p.syn_pt_id = i.syn_pt_id
)
SELECT a.site, a.syn_pt_id, a.index_date, a.index_type, a.sex, a.race_ethnicity,
       CASE WHEN a.age IS NULL OR a.age < 0 THEN 'unknown' WHEN a.age = 0 THEN '<1' WHEN a.age <= 4 THEN '1-4'
            WHEN a.age <= 9 THEN '5-9' WHEN a.age <= 15 THEN '10-15' WHEN a.age <= 20 THEN '16-20'
            WHEN a.age <= 35 THEN '21-35' WHEN a.age <= 45 THEN '36-45' WHEN a.age <= 55 THEN '46-55'
            WHEN a.age <= 65 THEN '56-65' ELSE '66+' END AS age_group,
       c.CCI_score, coalesce(o.n, 0) AS n_new_categories, o.first_day AS first_onset_days
FROM aged a
JOIN cci_all c ON c.syn_pt_id = a.syn_pt_id
LEFT JOIN onsets o ON o.syn_pt_id = a.syn_pt_id
