WITH @index_events@, @pasc@, @charlson@, @demographics@, @matched@
, traits AS (
    SELECT t.site, t.sex, t.age_group, t.race_ethnicity, c.CCI_category, p.pasc_yn, p.subphenotype_name
    FROM pair_traits t
    JOIN cci_all c ON c.syn_pt_id = t.syn_pt_id
    JOIN pasc_pts p ON p.syn_pt_id = t.syn_pt_id
    WHERE t.is_case
),
as_is AS (SELECT *, count(*) OVER (PARTITION BY site, sex, age_group, race_ethnicity) AS n FROM traits),
no_race AS (SELECT * REPLACE (count(*) OVER (PARTITION BY site, sex, age_group) AS n, '*' AS race_ethnicity)
            FROM as_is WHERE n < 11),
no_age AS (SELECT * REPLACE (count(*) OVER (PARTITION BY site, sex) AS n, '*' AS age_group) FROM no_race WHERE n < 11),
no_sex AS (SELECT * REPLACE (count(*) OVER (PARTITION BY site) AS n, '*' AS sex) FROM no_age WHERE n < 11)
SELECT * EXCLUDE (n)
FROM (SELECT * FROM as_is UNION ALL SELECT * FROM no_race UNION ALL SELECT * FROM no_age UNION ALL SELECT * FROM no_sex) released
WHERE n >= 11
