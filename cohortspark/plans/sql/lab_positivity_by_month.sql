SELECT site, CAST(year(result_date) AS INTEGER) AS year, CAST(month(result_date) AS INTEGER) AS month,
       count(*) AS n_tests,
       count(*) FILTER (WHERE result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE')) AS n_positive,
       CAST(count(*) FILTER (WHERE result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE')) AS DOUBLE)
           / count(*) AS share_positive
FROM lab_result_cm
WHERE patid IS NOT NULL AND result_date IS NOT NULL
  AND lab_loinc IN (SELECT concept_code FROM covid_tests)
GROUP BY site, year(result_date), month(result_date)
