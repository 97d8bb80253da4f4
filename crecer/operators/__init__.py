"""DataFrame -> DataFrame operators: checks, cleaning, merging, cohorts, audits."""
