ia_rows AS (
    SELECT site, patid, site || '_' || patid AS syn_pt_id, index_date, index_type, index_result, enc_type
    FROM index_all
    WHERE patid IS NOT NULL AND index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
),
ia_flags AS (
    SELECT syn_pt_id,
           coalesce(bool_or(index_type = 'lab' AND index_result = 'positive'), false) AS lab,
           coalesce(bool_or(index_type = 'covid_dx'), false) AS covid_dx,
           coalesce(bool_or(index_type = 'covid_dx' AND enc_type IN ('IP', 'EI')), false) AS inpatient,
           coalesce(bool_or(index_type = 'covid_dx' AND enc_type IN ('AV', 'ED', 'TH', 'OA')), false) AS outpatient,
           count(DISTINCT CASE WHEN index_type = 'covid_dx' AND enc_type IN ('AV', 'ED', 'TH', 'OA')
                               THEN index_date END) >= 2 AS two_outpatient,
           coalesce(bool_or(index_type = 'paxlovid'), false) AS paxlovid,
           coalesce(bool_or(index_type = 'remdesivir'), false) AS remdesivir,
           coalesce(bool_or(index_type = 'complications'), false) AS complications,
           coalesce(bool_or(index_type = 'pasc'), false) AS pasc
    FROM ia_rows
    GROUP BY syn_pt_id
),
ia_members AS (
    SELECT syn_pt_id FROM ia_flags WHERE lab OR inpatient OR two_outpatient
),
ia_eligible AS (
    SELECT r.*
    FROM ia_rows r
    WHERE r.syn_pt_id IN (SELECT syn_pt_id FROM ia_members)
      AND NOT coalesce(r.index_type = 'paxlovid', false)
      AND NOT coalesce(r.index_type = 'lab' AND r.index_result = 'negative', false)
),
idx AS (
    SELECT site, patid, syn_pt_id, index_date, index_type, index_result, enc_type
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY syn_pt_id
            ORDER BY index_date, index_type NULLS LAST, enc_type NULLS LAST, index_result NULLS LAST) AS rn
        FROM ia_eligible
    ) ranked
    WHERE rn = 1
)
