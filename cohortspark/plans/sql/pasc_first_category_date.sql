WITH @index_events@, @pasc@
SELECT syn_pt_id, first_date, ccsr_category
FROM (
    SELECT *, row_number() OVER (PARTITION BY syn_pt_id ORDER BY first_date, ccsr_category) AS rn FROM legacy
) ranked
WHERE rn = 1
