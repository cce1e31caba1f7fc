WITH ari AS (
    SELECT concept_code, arg_min(concept_name, CASE WHEN vocabulary_id = 'ICD10CM' THEN 0 ELSE 1 END) AS concept_name
    FROM (SELECT DISTINCT vocabulary_id, concept_code, concept_name FROM ari_mapping) m
    GROUP BY concept_code
),
lookup AS (
    SELECT d.diagnosisid, d.site, d.site || '_' || d.patid AS syn_pt_id, d.admit_date, d.dx, a.concept_name
    FROM diagnosis d JOIN ari a ON a.concept_code = d.dx
)
SELECT * FROM lookup
