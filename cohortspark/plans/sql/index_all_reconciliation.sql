WITH rebuilt AS (
@index_all_rebuilt@
),
new_side AS (
    SELECT DISTINCT site, patid, index_date, index_type, index_result, enc_type FROM rebuilt
),
old_side AS (
    SELECT DISTINCT site, patid, index_date, index_type, index_result, enc_type FROM index_all WHERE patid IS NOT NULL
),
sides AS (
    SELECT site, index_type, 1 AS b, 0 AS s, 0 AS r FROM (SELECT * FROM old_side INTERSECT SELECT * FROM new_side)
    UNION ALL
    SELECT site, index_type, 0, 1, 0 FROM (SELECT * FROM old_side EXCEPT SELECT * FROM new_side)
    UNION ALL
    SELECT site, index_type, 0, 0, 1 FROM (SELECT * FROM new_side EXCEPT SELECT * FROM old_side)
)
SELECT site, index_type, CAST(sum(b) AS BIGINT) AS n_both, CAST(sum(s) AS BIGINT) AS n_only_stored,
       CAST(sum(r) AS BIGINT) AS n_only_rebuilt
FROM sides
GROUP BY site, index_type
