"""DataFrame -> DataFrame operators: indications, cohort rules, PASC, Charlson, reports."""
