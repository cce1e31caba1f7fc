SELECT site, site || '_' || patid AS syn_pt_id, lab_result_cm_id, encounterid, lab_loinc, result_date, result_qual,
       result_modifier, result_num, result_unit
FROM lab_result_cm
