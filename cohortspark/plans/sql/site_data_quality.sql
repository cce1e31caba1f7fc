SELECT t.site, 'diagnosis' AS tbl, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnosis x WHERE x.site = t.site) dd) AS n_repeated,
       count(*) FILTER (WHERE t.patid IS NULL) AS n_null_patid,
       count(*) FILTER (WHERE t.patid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM demographic m WHERE m.site = t.site AND m.patid = t.patid)) AS n_unknown_patient,
       count(*) FILTER (WHERE t.admit_date IS NULL) AS n_null_date,
       CAST(0 AS BIGINT) AS n_bad_date
FROM diagnosis t
GROUP BY t.site
UNION ALL
SELECT t.site, 'lab_result_cm' AS tbl, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_result_cm x WHERE x.site = t.site) dd) AS n_repeated,
       count(*) FILTER (WHERE t.patid IS NULL) AS n_null_patid,
       count(*) FILTER (WHERE t.patid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM demographic m WHERE m.site = t.site AND m.patid = t.patid)) AS n_unknown_patient,
       count(*) FILTER (WHERE t.result_date IS NULL) AS n_null_date,
       CAST(0 AS BIGINT) AS n_bad_date
FROM lab_result_cm t
GROUP BY t.site
UNION ALL
SELECT t.site, 'prescribing' AS tbl, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prescribing x WHERE x.site = t.site) dd) AS n_repeated,
       count(*) FILTER (WHERE t.patid IS NULL) AS n_null_patid,
       count(*) FILTER (WHERE t.patid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM demographic m WHERE m.site = t.site AND m.patid = t.patid)) AS n_unknown_patient,
       count(*) FILTER (WHERE t.rx_start_date IS NULL) AS n_null_date,
       count(*) FILTER (WHERE t.rx_start_date IS NOT NULL AND NOT coalesce(regexp_matches(t.rx_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$') AND try_strptime(substr(t.rx_start_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS n_bad_date
FROM prescribing t
GROUP BY t.site
