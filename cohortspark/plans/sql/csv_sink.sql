SELECT nullif(site, '') AS site, nullif(site || '_' || patid, '') AS syn_pt_id, nullif(patid, '') AS patid,
       birth_date, nullif(race, '') AS race, nullif(hispanic, '') AS hispanic, nullif(sex, '') AS sex
FROM demographic
