flat_base AS (
    SELECT i.site, i.syn_pt_id, i.index_date, d.sex, d.race_ethnicity, d.birth_date,
           d.age_as_of_today, d.age_as_of_today_group,
           datediff('day', d.birth_date, i.index_date) / 365.2425 AS age_as_of_index,
           p.pasc_yn, p.subphenotype_name
    FROM idx i
    JOIN demo_full d ON d.site = i.site AND d.patid = i.patid
    JOIN pasc_pts p ON p.syn_pt_id = i.syn_pt_id
),
flat AS (
    SELECT site, syn_pt_id, index_date, sex, race_ethnicity, birth_date, age_as_of_today, age_as_of_today_group,
           age_as_of_index,
           CASE WHEN age_as_of_index IS NULL OR isnan(age_as_of_index) OR round_even(age_as_of_index, 0) < 0 THEN 'unknown'
                WHEN round_even(age_as_of_index, 0) <= 0 THEN '<1'
                WHEN round_even(age_as_of_index, 0) <= 4 THEN '1-4'
                WHEN round_even(age_as_of_index, 0) <= 9 THEN '5-9'
                WHEN round_even(age_as_of_index, 0) <= 15 THEN '10-15'
                WHEN round_even(age_as_of_index, 0) <= 20 THEN '16-20'
                WHEN round_even(age_as_of_index, 0) <= 35 THEN '21-35'
                WHEN round_even(age_as_of_index, 0) <= 45 THEN '36-45'
                WHEN round_even(age_as_of_index, 0) <= 55 THEN '46-55'
                WHEN round_even(age_as_of_index, 0) <= 65 THEN '56-65'
                ELSE '66+' END AS age_as_of_index_group,
           pasc_yn, subphenotype_name
    FROM flat_base
)
