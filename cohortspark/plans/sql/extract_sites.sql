SELECT site, site || '_' || patid AS syn_pt_id, diagnosisid, encounterid, enc_type, admit_date, dx, dx_type,
       dx_source, raw_dx
FROM diagnosis
