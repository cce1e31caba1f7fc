WITH @index_events@, @pasc@
SELECT syn_pt_id, ccsr_category, days_incidence, date_incidence, year_incidence, month_incidence
FROM pasc_new
