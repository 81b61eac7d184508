"""Reports on the records of the crawler's web archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table


def url_host(url: Column | str) -> Column:
    """Host of an absolute URL in lower case, without user name and port; null where there is no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", url)
    rest = F.substring(url, at + 3, F.length(url))
    place = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*", 0), r"(?s)^.*@", "")
    return F.when(at > 0, F.lower(F.regexp_replace(place, r":[^:\]]*$", "")))


def duplicate_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: archived pages, those that repeat another page's payload, and the bytes that revisits save.

    The first capture of each payload is found by its digest, so no page is
    compared with another.  Every other stored page with that payload is a
    repeat, so it is enough to count the first captures of each host.
    """
    records = read_table(spark, folder, "archive_records").withColumn("host", url_host("target_uri"))
    responses = records.where("record_type = 'response'")
    size = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    filled = responses.where(size > 0)
    first = filled.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.min(F.struct("captured_at", "record_id", "host")).alias("first"))
    firsts = first.groupBy(F.col("first.host").alias("host")).agg((-F.count(F.lit(1))).alias("repeats"))
    stored = responses.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count_if(size > 0).alias("repeats"))

    # Counted before the join: one error page may be behind a large part of all revisits.
    revisits = records.where("record_type = 'revisit'").groupBy("host", "refers_to").agg(F.count(F.lit(1)).alias("pages"))
    sizes = responses.select(F.col("record_id").alias("refers_to"), size.alias("size"))
    revisits = revisits.join(sizes, "refers_to", "left").select(
        "host", "pages", F.col("pages").alias("repeats"), (F.col("pages") * F.col("size")).alias("bytes_saved")
    )
    parts = revisits.unionByName(stored, allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True)
    return parts.groupBy("host").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pages", "repeats", "bytes_saved")))
