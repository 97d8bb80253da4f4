"""crecer: child-nutrition visit workbooks to cohort reports, on Spark.

The library cleans landed workbook rows, merges them into a keyed snowflake
(one measurement fact, seven dimensions) and groups the facts into cohorts by
severity, place, centre, sex and age.  Every step is a DataFrame-to-DataFrame
operator; the jobs in :mod:`crecer.plans` wire them to tables on disk.
"""

__version__ = "0.1.0"
