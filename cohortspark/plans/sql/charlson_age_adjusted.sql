WITH @index_events@, @charlson@,
births AS (SELECT site, patid, min(birth_date) AS birth_date FROM demographic WHERE patid IS NOT NULL GROUP BY site, patid),
aged AS (
    SELECT c.syn_pt_id, c.CCI_score, c.CCI_category,
           datediff('day', b.birth_date, i.index_date) / 365.2425 AS age
    FROM cci c
    JOIN idx i ON i.syn_pt_id = c.syn_pt_id
    LEFT JOIN births b ON b.site = i.site AND b.patid = i.patid
),
scored AS (
    SELECT *, CAST(CASE WHEN age IS NULL THEN NULL WHEN age >= 80 THEN 4 WHEN age >= 70 THEN 3
                        WHEN age >= 60 THEN 2 WHEN age >= 50 THEN 1 ELSE 0 END AS INTEGER) AS age_score
    FROM aged
)
SELECT syn_pt_id, CCI_score, CCI_category, age_score,
       CAST(CCI_score + age_score AS INTEGER) AS CCI_score_age_based,
       CASE WHEN CCI_score + age_score IS NULL THEN NULL WHEN CCI_score + age_score = 0 THEN '0'
            WHEN CCI_score + age_score <= 3 THEN '1-3' ELSE '4+' END AS CCI_category_age_based
FROM scored
