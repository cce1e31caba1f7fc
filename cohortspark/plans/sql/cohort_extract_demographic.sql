SELECT d.site, d.site || '_' || d.patid AS syn_pt_id, d.patid, d.birth_date, d.race, d.hispanic, d.sex
FROM demographic d
WHERE d.patid IS NOT NULL AND EXISTS (
    SELECT 1 FROM index_all i
    WHERE i.site = d.site AND i.patid = d.patid
      AND i.index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30')
