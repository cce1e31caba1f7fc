SELECT DISTINCT diagnosisid, site, patid, encounterid, enc_type, admit_date, dx, dx_type, dx_source, raw_dx
FROM diagnosis
