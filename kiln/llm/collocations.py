"""Phrases whose words occur together more often than apart, for each language.

A phrase can only be frequent if both phrases one word shorter are.  So phrases
grow word by word: those of m + 1 words are pairs of frequent phrases of m words,
one starting a word after the other.

* Each task numbers the phrases of its texts by frequency and counts pairs of
  numbers in tiles.  Tiles of frequent numbers are dense, a table with a cell for
  every pair; the rest is counted in sorted order.  The frequent pairs
  are numbered anew for the next length.
* Which phrases are frequent in the whole corpus is found by their hashes, summed
  over all tasks.  The tasks get the answer as a bitmap of fixed size.  It may let a
  rare phrase through but never stops a frequent one.
* What passes is counted once more by its words, so all counts are exact.

Only counts are shuffled.  Their keys are hashes or phrases, never a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.arrays import LOWER, slices, split_words, text_bytes, word_codes
from kiln.llm.blocks import group_count, pack, unpack
from kiln.session import cut_lineage

CHUNK_BYTES = 8 << 20
#: Numbers on each side of a tile, and tiles on each side of the corner where dense ones can lie.
TILE, CORNER = 1024, 8
#: A tile is dense from one pair for this many cells.
CELLS_PER_PAIR = 8
FILTER_BITS = 27
#: Hashes that a task holds before it sends their counts.
HELD = 1 << 21

#: Bytes that end a piece of text, and those of words.
CUT = np.zeros(256, bool)
CUT[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~CUT
IN_WORD[[0x20, 0x09]] = False


def rank_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number the pairs ``(left[i], right[i])`` by falling frequency.

    Returns the number of each place's pair (-1 where either side is below
    zero), and by number both sides and how often the pair occurs.
    """
    at = np.flatnonzero((left >= 0) & (right >= 0))
    a, b = left[at].astype(np.int64), right[at].astype(np.int64)
    corner = (a < TILE * CORNER) & (b < TILE * CORNER)
    tile = np.where(corner, a // TILE * CORNER + b // TILE, CORNER * CORNER)
    filled = np.bincount(tile, minlength=CORNER * CORNER + 1)[:-1] >= TILE * TILE // CELLS_PER_PAIR
    sparse = ~np.append(filled, False)[tile]

    local, keys, times = np.empty(len(at), np.int64), [], []
    for dense in np.flatnonzero(filled).tolist():
        own = np.flatnonzero(tile == dense)
        cells = a[own] % TILE * TILE + b[own] % TILE
        counts = np.bincount(cells, minlength=TILE * TILE)
        used = np.flatnonzero(counts)
        number = np.empty(TILE * TILE, np.int64)
        number[used] = np.arange(len(used)) + sum(map(len, keys))
        local[own] = number[cells]
        keys.append(((dense // CORNER * TILE + used // TILE) << 32) + dense % CORNER * TILE + used % TILE)
        times.append(counts[used])
    found, inverse, counts = np.unique((a[sparse] << 32) + b[sparse], return_inverse=True, return_counts=True)
    local[sparse] = inverse + sum(map(len, keys))
    key, count = np.concatenate([*keys, found]), np.concatenate([*times, counts])

    common = np.argsort(-count, kind="stable")
    rank = np.empty(len(common), np.int32)
    rank[common] = np.arange(len(common))
    ids = np.full(len(left), -1, np.int32)
    ids[at] = rank[local]
    return ids, key[common] >> 32, key[common] & 0xFFFFFFFF, count[common]


class Phrases(NamedTuple):
    """The distinct phrases of one length in some texts, the most frequent first."""

    words: np.ndarray
    langs: np.ndarray
    times: np.ndarray
    hashes: np.ndarray


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0x632BE59BD9B4E019))
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def passing(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each phrase may be frequent."""
    bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def text_phrases(texts: pa.Array, langs: pa.Array, longest: int, bitmap: np.ndarray) -> tuple[pa.Array, Iterator[Phrases]]:
    """The distinct words of the texts, and their phrases of 1, 2, ... ``longest`` words.

    A phrase is left out if the bitmap knows one of its parts to be rare.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = split_words(data, offsets, IN_WORD)
    codes, distinct = word_codes(found.values)
    text = np.repeat(np.arange(len(texts)), np.diff(found.rows))
    piece = np.searchsorted(np.flatnonzero(CUT[data]), found.starts)
    lang, lang_names = word_codes(langs)

    def grow() -> Iterator[Phrases]:
        ids, own_lang, word, times = rank_pairs(lang[text], codes)
        hashes = _mixed(_hashes(lang_names)[own_lang], _hashes(distinct)[word])
        words = word[:, None].astype(np.int32)
        yield Phrases(words, own_lang, times, hashes)
        follows = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False) if len(codes) else np.empty(0, bool)
        for _ in range(longest - 1):
            # Places without a phrase have number -1, which picks the last entry.
            left = np.where(np.append(passing(hashes, bitmap), False)[ids], ids, -1)
            right = np.where(follows, np.roll(left, -1), -1)
            ids, first, second, times = rank_pairs(left, right)
            words, own_lang = np.hstack([words[first], words[second, -1:]]), own_lang[first]
            hashes = _mixed(hashes[first], hashes[second])
            yield Phrases(words, own_lang, times, hashes)

    return distinct, grow()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and their languages in bounded amounts; a long text is cut where a piece ends, which no phrase crosses."""
    for part in slices(batches, "text", CHUNK_BYTES):
        texts, langs = part.column("text"), part.column("lang")
        if part.num_rows > 1 or texts.nbytes <= 2 * CHUNK_BYTES:
            yield texts, langs
            continue
        data, start = text_bytes(texts)[0], 0
        cuts = np.append(np.flatnonzero(CUT[data]), len(data))
        while start < len(data):
            end = int(cuts[min(np.searchsorted(cuts, start + CHUNK_BYTES), len(cuts) - 1)])
            yield pa.array([data[start:end].tobytes()], pa.large_binary()), langs
            start = end + 1


# Which phrases are frequent


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times, first)


def _frequent_bits(docs: DataFrame, size: int, least: int, bitmap: np.ndarray) -> np.ndarray:
    """The bits of all phrases of ``size`` words that occur ``least`` times or more.

    Hashes are summed in groups by their first bits, so each group makes its own stretch of the bitmap.
    """
    group_bits = min(16, group_count(docs).bit_length())
    schema = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("times", pa.binary())])

    def send(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        # 32 bits of a hash after those of its group.  More than ``least`` says no more than ``least``.
        bounds = np.searchsorted(keys >> np.uint64(32), np.arange((1 << group_bits) + 1))
        rows = []
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            span = slice(bounds[part], bounds[part + 1])
            low = (keys[span] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            rows.append({"part": part, "keys": pack(np.diff(low, prepend=0)), "times": pack(np.minimum(times[span], least))})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = np.empty(0, np.uint64), np.empty(0, np.int64)
        for texts, langs in _chunks(batches):
            *_, found = text_phrases(texts, langs, size, bitmap)[1]
            new = found.hashes >> np.uint64(32 - group_bits)
            keys, times = _summed(np.concatenate([keys, new]), np.concatenate([times, found.times]))
            if len(keys) > HELD:
                yield send(keys, times)
                keys, times = keys[:0], times[:0]
        yield send(keys, times)

    def bits(part: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        own = np.zeros(1 << (FILTER_BITS - group_bits), bool)
        own[keys[times >= least] >> (32 - FILTER_BITS + group_bits)] = True
        packed = np.packbits(own, bitorder="little").tobytes()
        return pa.RecordBatch.from_pylist([{"part": part, "keys": packed}] if own.any() else [], schema=schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, times, waiting = None, np.empty(0, np.int64), np.empty(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([times, *(t for _, t in waiting)]))

        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["part"] != part:
                if part is not None:
                    yield bits(part, *merged())
                part, keys, times, waiting = row["part"], keys[:0], times[:0], []
            waiting.append((np.cumsum(unpack(row["keys"]), dtype=np.int64), unpack(row["times"]).astype(np.int64)))
            if sum(len(k) for k, _ in waiting) > max(HELD, len(keys)):
                keys, times = merged()
                waiting = []
        if part is not None:
            yield bits(part, *merged())

    types = "part int, keys binary, times binary"
    rows = docs.mapInArrow(count, types).repartition("part").sortWithinPartitions("part").mapInArrow(add, types)
    found, stretch = bitmap.copy(), len(bitmap) >> group_bits
    for row in rows.select("part", "keys").toLocalIterator():
        found[row["part"] * stretch : (row["part"] + 1) * stretch] |= np.frombuffer(row["keys"], np.uint8)
    return found


def _stored(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def count_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """``(lang, size, phrase, times)`` for all phrases of up to ``longest`` words that occur ``least`` times or more.

    Words are lower-cased (A-Z) and separated by spaces and tabs; no phrase
    crosses one of ``.,;:!?`` or a line end.  Occurrences may overlap.  A row of
    ``size`` 0 holds the number of all words of the language.  Null texts are
    empty; documents without a language are of language ``und``.
    """
    source = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    # Of the longest phrases, few are left once both their parts must be frequent.
    for size in range(1, longest):
        bitmap = _frequent_bits(source, size, least, bitmap)
    groups = group_count(docs)
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("times", pa.int64())])
    packed = pa.schema([("part", pa.int32()), ("counts", pa.binary())])

    def listed(names: pa.Array, distinct: pa.Array, found: Phrases, size: int) -> pa.RecordBatch:
        words = [distinct.take(pa.array(found.words[:, k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())
        columns = [names.take(pa.array(found.langs)), pa.array(np.full(len(phrase), size, np.int32)), phrase.cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found.times)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _chunks(batches):
            names = word_codes(langs)[1].cast(pa.string())
            distinct, phrases = text_phrases(texts, langs, longest, bitmap)
            lists, parts = [], []
            for size, found in enumerate(phrases, 1):
                if size == 1:
                    total = np.bincount(found.langs, found.times, len(names)).astype(np.int64)
                    columns = [names, pa.array([0] * len(names), pa.int32()), pa.array([""] * len(names)), pa.array(total)]
                    lists.append(pa.RecordBatch.from_arrays(columns, schema=schema))
                    parts.append((_hashes(names) % np.uint64(groups)).astype(np.int64))
                if size < longest:
                    kept = passing(found.hashes, bitmap)
                    found = Phrases(*(column[kept] for column in found))
                lists.append(listed(names, distinct, found, size))
                parts.append((found.hashes % np.uint64(groups)).astype(np.int64))
            # Equal phrases of all tasks have the same hash, so they meet in one group.
            part = np.concatenate(parts)
            order = np.argsort(part, kind="stable")
            ordered = pa.Table.from_batches(lists).combine_chunks().take(pa.array(order))
            bounds = np.searchsorted(part[order], np.arange(groups + 1))
            rows = [
                {"part": own, "counts": _stored(ordered.slice(bounds[own], bounds[own + 1] - bounds[own]))}
                for own in np.flatnonzero(np.diff(bounds)).tolist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=packed)

    def summed(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(["lang", "size", "phrase"]).aggregate([("times", "sum")])
        return total.rename_columns({"times_sum": "times"}).select(schema.names)

    def frequent(total: pa.Table) -> list[pa.RecordBatch]:
        kept = pc.or_(pc.equal(total["size"], 0), pc.greater_equal(total["times"], least))
        return total.filter(kept).to_batches()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, waiting = None, schema.empty_table(), []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["part"] != part:
                yield from frequent(summed([total, *waiting]))
                part, total, waiting = row["part"], schema.empty_table(), []
            waiting.append(pa.ipc.open_stream(row["counts"]).read_all())
            if sum(table.num_rows for table in waiting) > max(HELD, total.num_rows):
                total, waiting = summed([total, *waiting]), []
        yield from frequent(summed([total, *waiting]))

    counted = source.mapInArrow(run, "part int, counts binary").repartition("part").sortWithinPartitions("part")
    return counted.mapInArrow(add, "lang string, size int, phrase string, times long")


def rank_collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``counts`` is a stored table from ``count_phrases``.  A phrase of ``a`` occurrences is cut
    into two parts of ``l`` and ``r``; the score is 1000 a n / (l r), rounded down,
    at its lowest cut (ties: the shortest first part), with ``n`` words in the
    language.  A phrase that only occurs inside one longer phrase is left out.
    Ranks go by score, occurrences, then the phrase in byte order.
    """
    words = F.split("phrase", " ")

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    shorter = F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1)))
    covered = counts.where("size > 2").select("lang", shorter.alias("phrase"), "times").distinct()
    phrases = counts.where("size > 1").join(covered, ["lang", "phrase", "times"], "left_anti")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", part(1, F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("size") - F.col("k")))
    known = counts.where("size > 0")
    first = known.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    exact = {name: f"cast({name} as decimal(19, 0))" for name in ("times", "n", "l", "r")}
    score = F.expr(f"(1000 * {exact['times']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", F.col("times").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, **columns: str) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, from all texts of ``docs``."""
    return rank_collocations(cut_lineage(count_phrases(docs, least, longest, **columns)), top)
