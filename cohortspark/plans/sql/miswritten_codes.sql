WITH codes AS (
    SELECT code FROM code_sets WHERE vocabulary = 'ICD10CM' AND code IS NOT NULL
    UNION
    SELECT icd10cm_code_clean FROM pasc_definition WHERE icd10cm_code_clean IS NOT NULL
),
bare AS (
    SELECT upper(regexp_replace(code, '[.\s\x{0B}\x{85}\p{Z}]', '', 'g')) AS bare, min(code) AS intended_code
    FROM codes
    GROUP BY 1
),
found AS (
    SELECT DISTINCT d.site, d.dx, b.intended_code, d.diagnosisid, d.patid
    FROM diagnosis d
    JOIN bare b ON b.bare <> '' AND b.bare = upper(regexp_replace(d.dx, '[.\s\x{0B}\x{85}\p{Z}]', '', 'g'))
    WHERE d.dx NOT IN (SELECT code FROM codes)
)
SELECT f.site, f.dx, f.intended_code, count(DISTINCT f.diagnosisid) AS n_rows, count(DISTINCT f.patid) AS n_patients,
       count(DISTINCT f.patid) FILTER (WHERE r.patid IS NULL) AS n_patients_missed
FROM found f
LEFT JOIN (SELECT DISTINCT site, patid, dx FROM diagnosis) r
       ON r.site = f.site AND r.patid = f.patid AND r.dx = f.intended_code
GROUP BY f.site, f.dx, f.intended_code
