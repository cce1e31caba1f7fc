SELECT d.site, d.site || '_' || d.patid AS syn_pt_id, d.admit_date, d.dx, f.ccsr_category
FROM diagnosis d
JOIN (SELECT DISTINCT icd10cm_code_clean, pasc AS ccsr_category FROM pasc_definition WHERE selected_stringent = 1) f
  ON d.dx = f.icd10cm_code_clean
WHERE d.patid IS NOT NULL AND d.admit_date IS NOT NULL
