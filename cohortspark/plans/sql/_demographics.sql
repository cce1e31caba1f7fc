demo_clean AS (
    SELECT site, patid, site || '_' || patid AS syn_pt_id, birth_date,
           CASE sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
                    WHEN 'A' THEN 'Other/Missing/Unknown' WHEN 'NI' THEN 'Other/Missing/Unknown'
                    WHEN 'UN' THEN 'Other/Missing/Unknown' WHEN 'OT' THEN 'Other/Missing/Unknown'
                    ELSE sex END AS sex,
           CASE race WHEN '01' THEN 'American Indian or Alaska Native' WHEN '1' THEN 'American Indian or Alaska Native'
                     WHEN '02' THEN 'Asian' WHEN '2' THEN 'Asian'
                     WHEN '03' THEN 'Black or African American' WHEN '3' THEN 'Black or African American'
                     WHEN '04' THEN 'Native Hawaiian or Other Pacific Islander'
                     WHEN '4' THEN 'Native Hawaiian or Other Pacific Islander'
                     WHEN '05' THEN 'White' WHEN '5' THEN 'White'
                     WHEN '06' THEN 'Multiple race' WHEN '6' THEN 'Multiple race'
                     WHEN '07' THEN 'Refuse to answer' WHEN '7' THEN 'Refuse to answer'
                     WHEN 'NI' THEN 'No race information' WHEN '0' THEN 'Unknown' WHEN 'UN' THEN 'Unknown'
                     WHEN 'OT' THEN 'Other'
                     ELSE race END AS race,
           CASE hispanic WHEN 'Y' THEN 'Hispanic' WHEN 'N' THEN 'Not hispanic' WHEN 'R' THEN 'Refuse to answer'
                         WHEN 'NI' THEN 'No ethnicity information' WHEN 'UN' THEN 'Unknown' WHEN 'OT' THEN 'Other'
                         ELSE hispanic END AS hispanic
    FROM (SELECT DISTINCT site, patid, birth_date, sex, race, hispanic FROM demographic) distinct_rows
),
demo_labels AS (
    SELECT *,
           CASE WHEN hispanic = 'Not hispanic' AND race = 'White' THEN 'Non-Hispanic white'
                WHEN hispanic = 'Not hispanic' AND race = 'Black or African American' THEN 'Non-Hispanic black'
                WHEN hispanic = 'Hispanic' THEN 'Hispanic'
                WHEN hispanic = 'Not hispanic' AND race = 'Asian' THEN 'Non-hispanic Asian'
                WHEN race IN ('Native Hawaiian or Other Pacific Islander', 'American Indian or Alaska Native',
                              'Other', 'Multiple race') OR hispanic = 'Other' THEN 'Other'
                WHEN race IN ('Unknown', 'Refuse to answer', 'No race information', 'No ethnicity information', '')
                  OR hispanic IN ('Unknown', 'Refuse to answer', 'No race information', 'No ethnicity information', '')
                  THEN 'Missing/Unknown'
                ELSE 'ISSUE WITH RACE OR ETHNICITY COLUMN' END AS race_ethnicity,
           datediff('day', birth_date, DATE '2023-03-01') / 365.2425 AS age_as_of_today
    FROM demo_clean
),
demo_full AS (
    SELECT *,
           CASE WHEN age_as_of_today IS NULL OR isnan(age_as_of_today) OR round_even(age_as_of_today, 0) < 0 THEN 'unknown'
                WHEN round_even(age_as_of_today, 0) <= 0 THEN '<1'
                WHEN round_even(age_as_of_today, 0) <= 4 THEN '1-4'
                WHEN round_even(age_as_of_today, 0) <= 9 THEN '5-9'
                WHEN round_even(age_as_of_today, 0) <= 15 THEN '10-15'
                WHEN round_even(age_as_of_today, 0) <= 20 THEN '16-20'
                WHEN round_even(age_as_of_today, 0) <= 35 THEN '21-35'
                WHEN round_even(age_as_of_today, 0) <= 45 THEN '36-45'
                WHEN round_even(age_as_of_today, 0) <= 55 THEN '46-55'
                WHEN round_even(age_as_of_today, 0) <= 65 THEN '56-65'
                ELSE '66+' END AS age_as_of_today_group
    FROM demo_labels
)
