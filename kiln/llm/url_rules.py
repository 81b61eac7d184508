"""Allow and block URLs by host and path rules with a sort-merge range join.

Hosts are written backwards (``net.example.www.``).  A rule for a host and its
subdomains then covers one interval of keys, and intervals of different rules
are nested or apart.  URLs and rules are sorted together and swept once with a
stack of the rules that are active at the current key.

The key space is cut into ranges with about as many URLs each; a busy host, or
one URL that repeats, is spread over several.  A rule goes to every range that
its interval touches.  Cuts only decide where work is done, never a verdict.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLED_PER_RANGE = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``, so that subdomains follow their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _cut_points(urls: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Keys that split the URLs into ranges of similar size, from a sample of fixed size."""
    rows = urls.count()
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(1, rows))
    drawn = urls.where(F.pmod(F.xxhash64("spread"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted((row["key"], row["spread"]) for row in drawn.select("key", "spread").collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _sweep(batches: Iterator[pa.RecordBatch], default: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Match each URL against the stack of active hosts; each holds its path rules by length."""
    stack: list[tuple[str, dict[int, dict[str, tuple[str, str]]]]] = []
    current = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["range"] != current:
                current, stack = row["range"], []
            key, path = row["key"], row["path"]
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row["verdict"] is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1].setdefault(len(path), {})[path] = (row["host"] + path, row["verdict"])
                continue
            fitting = [
                rules[path[:length]] for _, paths in stack for length, rules in paths.items() if path[:length] in rules
            ]
            # Of two rules as long as each other, the one for the longer host wins: it comes later on the stack.
            rule, verdict = max(reversed(fitting), key=lambda fit: len(fit[0]), default=(None, default))
            found.append({"id": row["id"], "host": row["host"], "path": path, "rule": rule, "verdict": verdict})
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    ranges: int | None = None,
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits
    its host and all subdomains if the URL's path starts with its path.  The
    longest fitting rule decides, else ``default``.  Of rules that differ in
    the verdict only, the last in alphabetical order holds (block before
    allow).  Rules with a null column or an empty host are ignored; URLs that
    are null or have no ``://`` have an empty host, which no rule fits.
    """
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = pages.schema[id_column].dataType.simpleString()
    host, path = host_and_path(F.col(url_column))
    spread = F.xxhash64(F.col(id_column), F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), spread.alias("spread"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    cuts = _cut_points(urls, ranges)
    arrow_id = pages.select(id_column).limit(0).toArrow().schema.field(0).type

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = zip(batch.column("key").to_pylist(), batch.column("spread").to_pylist(), strict=True)
            found = pa.array([bisect_right(cuts, point) for point in points], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "range"])

    placed = urls.mapInArrow(place, f"id {id_type}, host string, path string, spread long, key string, range int")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            # "/" follows ".", so it ends the interval of keys that start with the rule's.
            first = [bisect_right(cuts, (key, -(1 << 63))) for key in keys]
            last = [bisect_right(cuts, (key[:-1] + "/", -(1 << 63))) for key in keys]
            spans = pa.array([list(range(a, b + 1)) for a, b in zip(first, last, strict=True)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "ranges"])

    wanted = rules.select("host", "path", "verdict").where("host != '' and path is not null and verdict is not null")
    wanted = wanted.withColumn("host", F.translate("host", CAPITALS, SMALL)).groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    covered = wanted.withColumn("key", host_key(F.col("host"))).mapInArrow(
        cover, "host string, path string, verdict string, key string, ranges array<int>"
    )
    spread_rules = covered.select("host", "path", "verdict", "key", F.explode("ranges").alias("range"))

    schema = pa.schema(
        [("id", arrow_id), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]
    )
    together = placed.drop("spread").unionByName(spread_rules, allowMissingColumns=True)
    # At equal keys the rules come first.
    ordered = together.repartition("range").sortWithinPartitions("range", "key", F.col("verdict").isNull())
    return ordered.mapInArrow(
        lambda batches: _sweep(batches, default, schema),
        f"id {id_type}, host string, path string, rule string, verdict string",
    )
