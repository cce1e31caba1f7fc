SELECT DISTINCT icd10cm_code_clean AS i10_code, pasc AS ccsr_category, pasc_name_simple
FROM pasc_definition
WHERE selected_stringent = 1
