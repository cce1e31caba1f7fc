SELECT site, site || '_' || patid AS syn_pt_id, patid, birth_date, race, hispanic, sex
FROM demographic
