"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint: bit i is set when it is set in over half
of the hashes of the text's word shingles.  Texts whose fingerprints differ in
few bits are near copies, and copies of copies form one group.

Fingerprints are compared once per distinct value, so exact copies cost
nothing.  To find the close pairs, a fingerprint is split into ``max_bits + 3``
blocks.  Two fingerprints at most ``max_bits`` apart agree on at least three
whole blocks, so joining on every choice of three blocks meets every close
pair, and the join condition verifies the distance.

Where very many distinct fingerprints share three blocks, pairs would grow
with the square of their number.  Those fingerprints are linked through shared
neighbours instead: a and b are within d bits exactly when some value lies
within d - 1 bits of a and one bit of b.  That costs a fixed number of rows
for each fingerprint and misses no link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import LOWER, NOT_SPACE, SLICE_BYTES, slices, split_words, text_bytes
from kiln.operators.components import connected_components
from kiln.session import cut_lineage

SHARED_BLOCKS = 3
#: Shingles whose hashes and bits are in memory at a time.
HASHED_AT_ONCE = 1 << 17


def _bit_counts(texts: pa.Array, shingle_words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many shingle hashes of each text each of the 64 bits is set, and its number of shingles."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = split_words(data, offsets, NOT_SPACE)
    lengths, counts = words.ends - words.starts, np.diff(words.rows)

    # The words again, each followed by one space, so that a shingle is a plain slice.
    at = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths + 1, out=at[1:])
    joined = np.full(at[-1], 0x20, np.uint8)
    joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[NOT_SPACE[data]]
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest

    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    rows = np.append(0, np.cumsum(shingles))
    bits = np.zeros((len(counts), 64), np.int64)
    for start in range(0, int(rows[-1]), HASHED_AT_ONCE):
        place = np.arange(start, min(start + HASHED_AT_ONCE, rows[-1]))
        owner = np.searchsorted(rows, place, side="right") - 1
        first = place - rows[owner] + words.rows[owner]
        last = first + np.minimum(counts[owner], shingle_words)
        spans = zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)
        hashes = np.fromiter((digest(text[a:b], seed) for a, b in spans), "<u8", len(place))
        flags = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        bits[owner[edges]] += np.add.reduceat(flags, edges, axis=0, dtype=np.int64)
    return bits, shingles


def _long_text_counts(text: pa.Array, shingle_words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``_bit_counts`` of one long text, some of its words at a time."""
    data, _ = text_bytes(text)
    inside = NOT_SPACE[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    total = len(starts) - shingle_words + 1
    if total < 1:
        return _bit_counts(text, shingle_words, seed)
    bits = np.zeros((1, 64), np.int64)
    ends = np.append(starts, len(data))
    for first in range(0, total, HASHED_AT_ONCE):
        last = min(first + HASHED_AT_ONCE, total) + shingle_words - 1
        part = pa.array([data[ends[first] : ends[last]].tobytes()], pa.large_binary())
        bits += _bit_counts(part, shingle_words, seed)[0]
    return bits, np.array([total])


def text_fingerprints(texts: pa.Array, shingle_words: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of every text as unsigned 64-bit integers.

    Words are lower-cased (A-Z) and separated by ASCII white space.  Repeated
    shingles count each time.  A text of fewer words than a shingle is one
    shingle, and a text without words (or null) has fingerprint zero.
    """
    long = len(texts) == 1 and texts.nbytes > SLICE_BYTES
    bits, shingles = (_long_text_counts if long else _bit_counts)(texts, shingle_words, seed)
    return np.packbits(2 * bits > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``(id, simhash)`` for every row; ``simhash`` holds the 64 bits as a signed long."""
    ids = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = text_fingerprints(part.column("text"), shingle_words, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints)], ["id", "simhash"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {ids}, simhash long")


def _masks(max_bits: int) -> list[int]:
    """For each choice of shared blocks, the signed 64-bit mask that keeps them."""
    blocks = max_bits + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    kept = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in itertools.combinations(itertools.pairwise(edges), SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def _within(bits: int) -> list[int]:
    """Every 64-bit value with at most ``bits`` bits set, signed."""
    values = [sum(1 << i for i in c) for n in range(bits + 1) for c in itertools.combinations(range(64), n)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(u, v)`` that connect ``prints`` exactly as all pairs within ``max_bits`` would."""

    def around(bits: int, near: bool) -> DataFrame:
        values = F.transform(F.lit(_within(bits)), lambda flip: flip.bitwiseXOR(F.col("u")))
        return prints.select("u", F.explode(values).alias("meeting"), F.lit(near).alias("near"))

    if max_bits < 1:
        return prints.select("u", F.col("u").alias("v"))
    if max_bits == 1:
        # Two neighbours of one value can be two bits apart, so only neighbours that exist count.
        existing = prints.select(F.col("u").alias("meeting"), F.col("u").alias("v"))
        return around(1, True).join(existing, "meeting").where("u != v").select("u", "v")
    meetings = around(1, True).unionByName(around(max_bits - 1, False))
    hosts = meetings.where("near").groupBy("meeting").agg(F.min("u").alias("v"))
    return meetings.join(hosts, "meeting").where("u != v").select("u", "v").distinct()


def close_fingerprints(prints: DataFrame, max_bits: int = 3, dense: int = 256) -> DataFrame:
    """Links ``(u, v)`` between distinct fingerprints in the column ``u`` of ``prints``.

    Connects exactly those that differ in ``max_bits`` bits or fewer, directly
    or through others.  ``dense`` is the number of distinct fingerprints with
    three equal blocks from which they are linked through shared neighbours.
    """
    masks = F.lit(_masks(max_bits))
    blocks = prints.select("u", F.posexplode(masks).alias("choice", "mask")).select(
        "u", "choice", F.col("u").bitwiseAND(F.col("mask")).alias("block")
    )
    sizes = blocks.groupBy("choice", "block").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowded = sizes.where(F.col("members") > dense).select("choice", "block")
    shared = blocks.join(sizes.where(F.col("members") <= dense).select("choice", "block"), ["choice", "block"])
    other = shared.select("choice", "block", F.col("u").alias("v"))
    pairs = (
        shared.join(other, ["choice", "block"])
        .where((F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))
        .select("u", "v")
    )
    packed = blocks.join(crowded, ["choice", "block"], "left_semi").select("u").distinct()
    return pairs.unionByName(_dense_links(packed, max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
    dense: int = 256,
) -> DataFrame:
    """One row ``(id, simhash, group_id)`` per document; ``group_id`` is the least id of its group.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; groups are closed under links.  Texts without words share
    fingerprint zero and link like any other.  Rows with a null id get a group
    but never name one; a group with null ids only has a null ``group_id``.
    Only ids and fingerprints are shuffled, never texts.
    """
    marked = cut_lineage(fingerprint_documents(docs, id_column, text_column, shingle_words))
    prints = cut_lineage(marked.groupBy(F.col("simhash").alias("u")).agg(F.min("id").alias("least")))
    links = close_fingerprints(prints.select("u"), max_bits, dense)
    parts = connected_components(links).withColumnRenamed("node", "u")
    placed = prints.join(parts, "u", "left").select("u", "least", F.coalesce("component", "u").alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("group_id"))
    groups = placed.join(named, "component").select(F.col("u").alias("simhash"), "group_id")
    return marked.join(groups, "simhash").select("id", "simhash", "group_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id.

    Columns and order of columns stay.  Rows with a null id stay, and so do
    all rows that carry the id of the document kept.
    """
    groups = near_duplicate_groups(docs, id_column, **options)
    copies = groups.where(F.col("id") != F.col("group_id")).select(F.col("id").alias(id_column)).distinct()
    return docs.join(copies, id_column, "left_anti").select(docs.columns)
