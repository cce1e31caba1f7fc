WITH @index_events@
SELECT syn_pt_id, lab, covid_dx, inpatient, outpatient, two_outpatient, paxlovid, remdesivir, complications, pasc,
       lab OR inpatient OR two_outpatient AS in_cohort
FROM ia_flags
