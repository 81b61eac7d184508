"""kiln: Spark DataFrame building blocks and jobs that turn raw web-shop feeds
into validated, analysis-ready tables.

Layout:
    kiln.sources    reading tables and splitting text file bodies into records
    kiln.functions  column expressions (parsing, cleaning, UTC calendar)
    kiln.operators  generic DataFrame -> DataFrame operators (dedupe, validate,
                    as-of and range lookups, change application, history,
                    connected components, sessions, marts)
    kiln.plans      the shop's jobs, each a function of (spark, folder)
    kiln.streaming  Structured Streaming versions of the loads
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
