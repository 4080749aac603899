"""End-to-end jobs.  Each function named after a report takes
``(spark, tables_dir)``, reads the tables it needs and returns the report as
a DataFrame; the DataFrame-level cores beside them do the actual work."""
