defn AS (
    SELECT DISTINCT icd10cm_code_clean AS i10_code, pasc AS ccsr_category
    FROM pasc_definition
    WHERE selected_stringent = 1
),
coded AS (
    SELECT i.site, i.patid, i.syn_pt_id, i.index_date, f.ccsr_category, d.dx, d.admit_date,
           CAST(d.admit_date - i.index_date AS INTEGER) AS d
    FROM diagnosis d
    JOIN idx i ON d.site = i.site AND d.patid = i.patid
    JOIN defn f ON d.dx = f.i10_code
    WHERE d.admit_date IS NOT NULL AND d.admit_date <= DATE '2022-07-30'
),
legacy AS (
    SELECT syn_pt_id, ccsr_category, min(d) AS min_days, min(admit_date) AS first_date
    FROM coded
    WHERE NOT (d > -7 AND d < 30) AND d <= 180
    GROUP BY syn_pt_id, ccsr_category
),
current_first AS (
    SELECT site, syn_pt_id, ccsr_category, min(d) AS min_days, min(admit_date) AS first_date
    FROM coded
    WHERE NOT (d >= -7 AND d <= 30) AND d <= 180
    GROUP BY site, syn_pt_id, ccsr_category
),
pasc_new AS (
    SELECT site, syn_pt_id, ccsr_category, min_days AS days_incidence, first_date AS date_incidence,
           CAST(year(first_date) AS INTEGER) AS year_incidence,
           CAST(month(first_date) AS INTEGER) AS month_incidence
    FROM current_first
    WHERE min_days >= 0
),
legacy_flag AS (
    SELECT syn_pt_id, max(CASE WHEN min_days > 30 THEN 1 ELSE 0 END) AS pasc_yn
    FROM legacy
    GROUP BY syn_pt_id
),
legacy_sub AS (
    SELECT syn_pt_id, ccsr_category AS subphenotype_name, min_days AS subphenotype_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY syn_pt_id ORDER BY min_days, ccsr_category) AS rn
        FROM legacy
        WHERE min_days >= 0
    ) ranked
    WHERE rn = 1
),
pasc_pts AS (
    SELECT i.site, i.patid, i.syn_pt_id, i.index_date,
           CAST(coalesce(f.pasc_yn, 0) AS INTEGER) AS pasc_yn,
           s.subphenotype_name,
           CAST(s.subphenotype_days AS INTEGER) AS subphenotype_days,
           CASE WHEN s.subphenotype_days IS NULL OR s.subphenotype_days < 30 THEN NULL
                WHEN s.subphenotype_days < 60 THEN '30-59'
                WHEN s.subphenotype_days < 90 THEN '60-89'
                WHEN s.subphenotype_days < 120 THEN '90-119'
                WHEN s.subphenotype_days < 150 THEN '120-149'
                ELSE '150+' END AS subphenotype_interval
    FROM idx i
    LEFT JOIN legacy_flag f ON f.syn_pt_id = i.syn_pt_id
    LEFT JOIN legacy_sub s ON s.syn_pt_id = i.syn_pt_id
)
