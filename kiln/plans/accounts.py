"""Account jobs: cleaning and pseudonymising the CRM extracts, the type 2
account dimension, the billing change log and the reconciliation of both
systems.

The CRM delivers a full account list each month end (``account_snapshots``);
the billing database delivers a change log (``account_changes``).  Both are
keyed by ``account_id``, which spreads evenly, so per-account windows are
cheap; the few extract dates are handled as a tiny broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import clean_email, collapse_whitespace, trim_ws
from kiln.operators.changes import (
    changed_columns,
    count_multiset,
    empty_state,
    live_rows,
    merge_changes,
    upsert,
)
from kiln.operators.components import connected_components
from kiln.operators.dedupe import keep_first
from kiln.operators.digests import refresh_copy
from kiln.operators.history import history_from_changes, history_from_extracts, next_versions, number_extracts
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.parts import PartTable
from kiln.sources.tables import read_table
from kiln.streaming.runner import exists

SNAPSHOT_COLUMNS = [
    "account_id",
    "email",
    "full_name",
    "phone",
    "country_code",
    "city",
    "segment",
    "credit_limit",
    "is_active",
    "updated_at",
]
# Attributes whose change opens a new version of a CRM account.
CRM_TRACKED = ["email", "full_name", "country_code", "city", "segment", "credit_limit", "is_active"]
HISTORY_COLUMNS = ["account_id", "version", "valid_from", "valid_to", "is_current", *CRM_TRACKED]
# After-image columns of the billing change log.
BILLING_VALUES = ["email", "full_name", "country_code", "segment", "credit_limit", "status"]
MIN_PHONE_DIGITS = 7
#: Account ids in one part of a stored copy of the account list.
IDS_PER_PART = 1 << 18
#: Buckets of a new billing state table.
ACCOUNT_BUCKETS = 64


# ---------------------------------------------------------------- building blocks


def reduce_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_date, account_id): latest ``updated_at``, then smallest segment."""
    order = [F.col("updated_at").desc(), F.col("segment").asc()] + [
        F.col(c).asc_nulls_first() for c in ["email", "full_name", "phone", "country_code", "city", "credit_limit", "is_active"]
    ]
    return keep_first(snapshots, ["snapshot_date", "account_id"], order)


def cleaned_tracked(rows: DataFrame) -> DataFrame:
    """Tracked CRM values with email and name cleaned, so case and spacing are no change."""
    return rows.select(
        "snapshot_date",
        "account_id",
        clean_email("email").alias("email"),
        collapse_whitespace("full_name").alias("full_name"),
        "country_code",
        "city",
        "segment",
        "credit_limit",
        "is_active",
    )


def extract_of(snapshots: DataFrame, which: str = "latest") -> tuple[object, DataFrame]:
    """The date and rows of the earliest or latest extract.

    Only the one date value reaches the driver; the filter on it then reaches
    the Parquet scan.
    """
    agg = F.max if which == "latest" else F.min
    day = snapshots.agg(agg("snapshot_date")).first()[0]
    return day, snapshots.where(F.col("snapshot_date") == F.lit(day))


def billing_state(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Fold the change log into the billing state table (tombstones kept)."""
    keys, seq = ["account_id"], "lsn"
    values = [*BILLING_VALUES, "committed_at"]
    base = state if state is not None else empty_state(changes, keys, seq, values)
    return merge_changes(base, changes, keys, seq, "op", values)


def billing_current(state: DataFrame) -> DataFrame:
    """Readers' view of the billing state: live accounts only."""
    return live_rows(state).select(
        "account_id", *BILLING_VALUES, F.col("lsn").alias("last_lsn"), F.col("committed_at").alias("changed_at")
    )


def fold_billing_changes(table: PartTable, changes: DataFrame, version: int | None = None, buckets: int = ACCOUNT_BUCKETS) -> None:
    """Fold change log rows into a stored billing state, rewriting only the buckets of their accounts.

    Folding rows again changes nothing.
    """
    # The first fold fixes the number of buckets; the table keeps it as its note.
    number = int(table.folders()[1] or buckets)
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(number)).cast("int")
    # One row a bucket at most.
    touched = [row[0] for row in changes.select(bucket).distinct().collect()]
    state = table.read(touched)
    table.replace(billing_state(changes, state).withColumn("bucket", bucket), version, str(number))


# ---------------------------------------------------------------- jobs


def clean_account_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with email, name, city and country code normalised."""
    s = read_table(spark, folder, "account_snapshots")
    return s.select(
        "snapshot_date",
        "account_id",
        clean_email("email").alias("email"),
        collapse_whitespace("full_name").alias("full_name"),
        collapse_whitespace("city").alias("city"),
        F.upper(trim_ws("country_code")).alias("country_code"),
    )


def normalize_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct phone text with its digits and ``+digits`` form."""
    phones = read_table(spark, folder, "account_snapshots").select("phone").where(F.col("phone").isNotNull()).distinct()
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    norm = F.when(trim_ws("phone").startswith("+"), F.concat(F.lit("+"), F.col("digits"))).otherwise(F.col("digits"))
    return phones.withColumn("digits", digits).select(
        "phone", "digits", F.when(F.length("digits") > 0, norm).alias("phone_norm")
    )


def mask_account_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows without names or phones; emails as SHA-256 hashes plus their domain."""
    s = read_table(spark, folder, "account_snapshots")
    email = clean_email("email")
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    return s.select(
        "snapshot_date",
        "account_id",
        F.sha2(email, 256).alias("email_hash"),
        F.when(email.contains("@"), F.substring_index(email, "@", -1)).alias("email_domain"),
        F.when(F.length(digits) >= 2, F.substring(digits, -2, 2)).alias("phone_last2"),
        "country_code",
        "segment",
        "is_active",
    )


def scale_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Credit limits of the latest extract min-max scaled within each segment."""
    _, latest = extract_of(read_table(spark, folder, "account_snapshots"))
    acc = reduce_snapshots(latest).select("account_id", "segment", "credit_limit")
    bounds = acc.groupBy("segment").agg(F.min("credit_limit").alias("lo"), F.max("credit_limit").alias("hi"))
    j = acc.join(F.broadcast(bounds), "segment", "left")
    scaled = F.when(
        F.col("hi") != F.col("lo"),
        F.round((F.col("credit_limit") - F.col("lo")) / (F.col("hi") - F.col("lo")), 4),
    )
    return j.select("account_id", "segment", "credit_limit", scaled.cast("double").alias("scaled"))


def diff_account_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated, deleted or unchanged label per account between consecutive extracts.

    Each reduced row is sent to two comparisons (as the newer side of its own
    extract and the older side of the next one) and one grouped aggregation
    pairs them, a single shuffle for all extract pairs.
    """
    rows = cleaned_tracked(reduce_snapshots(read_table(spark, folder, "account_snapshots")))
    numbered = number_extracts(rows, "snapshot_date")
    r = rows.join(F.broadcast(numbered), "snapshot_date")
    vals = F.struct(*CRM_TRACKED)
    # Rows of the last extract also produce an "old" side for a comparison
    # index that has no extract; the inner join with the dates drops it.
    sides = r.select("account_id", F.col("ix").alias("cmp_ix"), F.lit("new").alias("side"), vals.alias("v")).unionByName(
        r.select("account_id", (F.col("ix") + 1).alias("cmp_ix"), F.lit("old").alias("side"), vals.alias("v"))
    )
    pairs = sides.where(F.col("cmp_ix") > 0).groupBy("cmp_ix", "account_id").agg(
        F.first(F.when(F.col("side") == "old", F.col("v")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("side") == "new", F.col("v")), ignorenulls=True).alias("new"),
    )
    diff = changed_columns("old", "new", CRM_TRACKED)
    out = pairs.join(F.broadcast(numbered.withColumnRenamed("ix", "cmp_ix")), "cmp_ix")
    change = (
        F.when(F.col("old").isNull(), F.lit("inserted"))
        .when(F.col("new").isNull(), F.lit("deleted"))
        .when(F.size(diff) > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return out.select(
        "snapshot_date",
        "account_id",
        change.alias("change"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), diff)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def upsert_account_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The first extract's account table after upserting the latest extract into it."""
    snaps = read_table(spark, folder, "account_snapshots")
    _, first = extract_of(snaps, "earliest")
    _, latest = extract_of(snaps, "latest")

    def table(rows):
        return reduce_snapshots(rows).select(*SNAPSHOT_COLUMNS, F.col("snapshot_date").alias("loaded_from"))

    return upsert(table(first), table(latest), ["account_id"])


def account_history(snapshots: DataFrame) -> DataFrame:
    """The type 2 account dimension over all extracts, built in one pass."""
    rows = cleaned_tracked(reduce_snapshots(snapshots))
    return history_from_extracts(rows, "account_id", "snapshot_date", CRM_TRACKED)


def _store_versions(versions: DataFrame, target: str, extract_date) -> None:
    """Store what an extract changed: closed versions beside the earlier ones, then all current ones.

    Each extract has folders of its own.  Loading it again after a load that
    broke off replaces those and no others.
    """
    versions = cut_lineage(versions.select(*HISTORY_COLUMNS))
    closed, current = versions.where("not is_current"), versions.where("is_current")
    closed.write.mode("overwrite").parquet(f"{target}/closed/extract={extract_date}")
    current.write.mode("overwrite").parquet(f"{target}/current/extract={extract_date}")


def read_account_history(spark: SparkSession, target: str) -> DataFrame:
    """All closed versions, and the current ones as of the last extract that was loaded whole."""
    current, closed = spark.read.parquet(f"{target}/current"), spark.read.parquet(f"{target}/closed")
    last = current.agg(F.max("extract")).first()[0]
    both = current.where(F.col("extract") == F.lit(last)).unionByName(closed.where(F.col("extract") <= F.lit(last)))
    return both.select(*HISTORY_COLUMNS)


def load_account_extracts(spark: SparkSession, snaps: DataFrame, target: str) -> None:
    """Load all extracts later than the stored ones into the account history at ``target``, oldest first."""
    stored = None
    if exists(spark, f"{target}/current"):
        stored = spark.read.schema("extract date").parquet(f"{target}/current").agg(F.max("extract")).first()[0]
    if stored is None:
        last = snaps.agg(F.max("snapshot_date")).first()[0]
        if last is not None:
            _store_versions(account_history(snaps), target, last)
        return
    later = snaps.where(F.col("snapshot_date") > F.lit(stored))
    # One value an extract.
    for day in sorted(row[0] for row in later.select("snapshot_date").distinct().collect()):
        extract = cleaned_tracked(reduce_snapshots(later.where(F.col("snapshot_date") == F.lit(day))))
        _store_versions(next_versions(read_account_history(spark, target), extract, "account_id", day, CRM_TRACKED), target, day)


def build_account_history_scd2(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type 2 account dimension: built from all but the last extract, then the last one is loaded into it.

    Loading an extract closes and opens versions; versions closed before are
    not written again.
    """
    target = target or new_output_dir(spark, "account_history")
    snaps = read_table(spark, folder, "account_snapshots")
    last_day, _ = extract_of(snaps, "latest")
    load_account_extracts(spark, snaps.where(F.col("snapshot_date") < F.lit(last_day)), target)
    load_account_extracts(spark, snaps, target)
    return read_account_history(spark, target)


def refresh_account_copy(spark: SparkSession, folder: str, target: str | None = None, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Bring a stored copy of the account list from the last extract but one to the last; returns the accounts that changed.

    Ranges of accounts in which nothing changed are neither compared nor
    written.  The copy at ``target`` lies in parts by range of account ids.
    """
    copy = PartTable(spark, target or new_output_dir(spark, "account_copy"), "id_range")
    snaps = read_table(spark, folder, "account_snapshots")
    day, last = extract_of(snaps, "latest")
    _, before = extract_of(snaps.where(F.col("snapshot_date") < F.lit(day)), "latest")
    for extract in (before, last):
        rows = cleaned_tracked(reduce_snapshots(extract)).drop("snapshot_date")
        changes = refresh_copy(copy, rows, "account_id", ids_per_part)
    return changes


def account_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how many accounts moved from one segment to another, by the type 2 account dimension."""
    versions = account_history(read_table(spark, folder, "account_snapshots"))
    before = F.lag("segment").over(Window.partitionBy("account_id").orderBy("version"))
    moves = versions.select("account_id", "version", F.trunc("valid_from", "month").alias("month"), before.alias("from_segment"), "segment")
    # An account's first version is no move.
    moves = moves.where("version > 1 and not (from_segment <=> segment)").withColumnRenamed("segment", "to_segment")
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count_distinct("account_id").alias("accounts"))


def apply_account_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current billing accounts from the change log; tombstones are stored, not shown."""
    target = target or new_output_dir(spark, "billing_accounts")
    billing_state(read_table(spark, folder, "account_changes")).write.mode("errorifexists").parquet(target)
    return billing_current(spark.read.parquet(target))


def account_history_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each billing account: a new one whenever a tracked value changes."""
    log = read_table(spark, folder, "account_changes").dropDuplicates(["lsn"])
    periods = history_from_changes(log, "account_id", "lsn", "committed_at", "op", BILLING_VALUES)
    return periods.select(
        "account_id",
        F.col("start_seq").alias("start_lsn"),
        "valid_from",
        "valid_to",
        "is_current",
        *BILLING_VALUES,
    )


def reconcile_crm_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the latest CRM extract against billing's current state, counted per tuple."""
    _, latest = extract_of(read_table(spark, folder, "account_snapshots"))
    billing = billing_current(billing_state(read_table(spark, folder, "account_changes")))

    def proj(df):
        return df.select("account_id", clean_email("email").alias("email"), "country_code", "segment")

    return count_multiset(proj(latest), proj(billing), ["account_id", "email", "country_code", "segment"])


def build_master_accounts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One record per account from CRM and billing: of each column, the newest value that is known.

    Of values as new as each other the smallest wins.  The table is written to
    ``target`` and read back.
    """
    target = target or new_output_dir(spark, "master_accounts")
    both = ["email", "full_name", "country_code", "segment", "credit_limit"]
    _, crm = extract_of(read_table(spark, folder, "account_snapshots"), "latest")
    crm = crm.select("account_id", *both, "phone", "city", F.col("updated_at").alias("known_at"), F.lit(True).alias("crm"))
    billing = billing_current(billing_state(read_table(spark, folder, "account_changes")))
    billing = billing.select("account_id", *both, "status", F.col("changed_at").alias("known_at"), F.lit(False).alias("crm"))
    rows = crm.unionByName(billing, allowMissingColumns=True)
    rows = rows.withColumn("email", F.lower(trim_ws("email"))).withColumn("full_name", collapse_whitespace("full_name"))

    def newest(name: str) -> Column:
        value = F.struct((-F.unix_micros("known_at")).alias("age"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), value))["value"].alias(name)

    columns = ["email", "full_name", "phone", "country_code", "city", "segment", "credit_limit", "status"]
    master = rows.groupBy("account_id").agg(
        *map(newest, columns), F.max("crm").alias("in_crm"), F.max(~F.col("crm")).alias("in_billing")
    )
    master.write.parquet(target)
    return spark.read.parquet(target)


def account_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked by a shared cleaned email or phone (7+ digits), as clusters.

    Accounts, emails and phones are nodes of one graph whose connected
    components are found with distributed joins; a popular email or phone is
    a high-degree node, handled by grouped minimums, never a list of pairs.
    """
    s = read_table(spark, folder, "account_snapshots")
    acct = F.concat(F.lit("a:"), F.col("account_id").cast("string"))
    email = clean_email("email")
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    by_email = s.where(email.isNotNull() & (F.length(email) > 0)).select(
        acct.alias("u"), F.concat(F.lit("e:"), email).alias("v")
    )
    by_phone = s.where(F.length(digits) >= MIN_PHONE_DIGITS).select(acct.alias("u"), F.concat(F.lit("p:"), digits).alias("v"))
    alone = s.select(acct.alias("u"), acct.alias("v"))
    comp = connected_components(by_email.unionByName(by_phone).unionByName(alone))
    accounts = comp.where(F.col("node").startswith("a:")).select(
        F.expr("substring(node, 3)").cast("bigint").alias("account_id"), "component"
    )
    per = accounts.groupBy("component").agg(
        F.min("account_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return accounts.join(per, "component").select("account_id", "cluster_id", "cluster_size")
