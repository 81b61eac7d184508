"""The shop's jobs.  Each public job takes ``(spark, folder)`` where ``folder``
holds the raw tables, and returns a DataFrame; the building blocks they share
take and return DataFrames."""
