"""Group spelling variants: words that differ by one edit from a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into
the other, that is, if their common beginning and common end together reach the
length of the longer word less one.

One of the two then covers half of the longer word.  So words meet by their first
half and by their last half, and only words that share one are compared.  Tasks compare
them in dense tiles: two blocks of words as matrices of code points, one row a word.
A half that very many words share is dealt to several tasks, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import LOWER, binary_array, runs, slices, text_bytes, word_codes
from kiln.session import cut_lineage

#: Words that share a half and are compared in one task; more are split into blocks of this size.
BLOCK_WORDS = 1 << 12
#: Words on a side of a tile, and code points of all its pairs at most.
TILE_WORDS = 128
TILE_CELLS = 1 << 22

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: First byte of the characters U+00C0 to U+00FF, which have two.
LATIN_LEAD = 0xC3


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of the bytes in runs of A-Z, a-z and U+00C0 to U+00FF, with the starts and ends of the runs."""
    lead = data == LATIN_LEAD
    inside = LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    return inside, *runs(inside, offsets)


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``(word, n, length)`` of all words of ``shortest`` characters or more that occur ``least`` times or more.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.  Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            data = LOWER[data]
            inside, starts, ends = letter_runs(data, offsets)
            codes, words = word_codes(binary_array(data[inside], ends - starts))
            words, times = words.cast(pa.large_string()), pa.array(np.bincount(codes, minlength=len(words)))
            kept = pc.greater_equal(pc.utf8_length(words), shortest)
            yield pa.RecordBatch.from_arrays([words.filter(kept).cast(pa.string()), times.filter(kept)], ["word", "n"])

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return frequent.withColumn("length", F.char_length("word"))


# Comparing words


def _matrix(words: pa.Array, lengths: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words from their first on, and from their last on backwards, both padded to one width."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<i4")
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # The last column is padding in every row, so that two rows always differ somewhere.
    ahead = np.full((len(lengths), int(lengths.max()) + 1), padding, np.int32)
    back = ahead.copy()
    ahead[row, place] = points
    back[row, lengths[row] - 1 - place] = points
    return ahead, back


def near_words(
    left: pa.Array, left_lengths: np.ndarray, right: pa.Array, right_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of two blocks of words, whether one edit separates them, and the length of their common beginning."""
    width = int(max(left_lengths.max(), right_lengths.max())) + 1
    common = []
    for a, b in zip(_matrix(left, left_lengths, -1), _matrix(right, right_lengths, -2), strict=True):
        shared = min(a.shape[1], b.shape[1], width)
        common.append((a[:, None, :shared] == b[None, :, :shared]).argmin(axis=2))
    longer = np.maximum(left_lengths[:, None], right_lengths[None, :])
    differ = abs(left_lengths[:, None] - right_lengths[None, :]) <= 1
    # Of one word in both blocks, beginning and end are the whole word.
    return differ & (common[0] < longer) & (common[0] + common[1] >= longer - 1), common[0]


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs, in both directions, among rows sorted by ``unit``."""
    lengths, unit = rows["length"].to_numpy(), rows["unit"].to_numpy()
    longer, back, own, mixed = (rows[name].to_numpy() for name in ("longer", "back", "own", "mixed"))
    words, times = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    size = max(1, min(TILE_WORDS, math.isqrt(TILE_CELLS // (int(lengths.max()) + 1))))
    for i in range(0, len(lengths), size):
        a = slice(i, min(i + size, len(lengths)))
        for j in range(i, len(lengths), size):
            if unit[j] > unit[a.stop - 1]:
                break
            b = slice(j, min(j + size, len(lengths)))
            near, begins = near_words(words[a.start : a.stop], lengths[a], words[b.start : b.stop], lengths[b])
            near &= unit[a, None] == unit[None, b]
            near &= np.maximum(lengths[a, None], lengths[None, b]) == longer[a, None]
            # Words that share both halves meet twice; the first half counts.
            near &= ~back[a, None] | (begins < longer[a, None] // 2)
            near &= ~mixed[a, None] | (own[a, None] != own[None, b])
            p, q = np.nonzero(near)
            if i == j:
                p, q = p[p < q], q[p < q]
            one, other = pa.array(np.concatenate([p + i, q + j])), pa.array(np.concatenate([q + j, p + i]))
            if len(one):
                yield pa.RecordBatch.from_arrays([words.take(one), words.take(other), times.take(other)], ["word", "near", "near_n"])


def near_pairs(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every near pair of distinct words, once in each direction.

    ``words`` is a stored table ``(word, n, length)`` with each word once.
    """
    halves = [
        F.struct((F.col("length") + more).alias("longer"), F.lit(back).alias("back"), half.alias("half"))
        for more in (0, 1)
        for size in [F.floor((F.col("length") + more) / 2).cast("int")]
        for back, half in ((False, F.substring("word", F.lit(1), size)), (True, F.substring("word", -size, size)))
    ]
    met = words.select("word", "n", "length", F.inline(F.array(*halves)))
    key = ["longer", "back", "half"]
    sizes = met.groupBy(key).agg(F.count(F.lit(1)).alias("members"), F.max("length").alias("top"))
    # A group without a word of the longer length has no pair of its own.
    sizes = sizes.where("members > 1 and top = longer").select(*key, F.ceil(F.col("members") / block_words).alias("blocks"))
    dealt = met.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first, second = F.least("own", "other"), F.greatest("own", "other")
    named = dealt.select(
        "word", "n", "length", "longer", "back", "half", "own", first.alias("first"), second.alias("second"),
        (F.col("own") != F.col("other")).alias("mixed"),
    )
    unit = ["longer", "back", "half", "first", "second"]
    ordered = named.repartition(*unit).sortWithinPartitions(*unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            rows = rows.combine_chunks()
            # Units end where any part of their name changes.
            changed = np.zeros(rows.num_rows, bool)
            for name in unit:
                column = rows[name]
                changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
            last = int(np.flatnonzero(changed)[-1]) if changed.any() else 0
            rows = rows.append_column("unit", pa.array(np.cumsum(changed)))
            if last:
                yield from _compare(rows.slice(0, last))
            held = rows.slice(last).drop_columns(["unit"])
        if held is not None:
            yield from _compare(held.append_column("unit", pa.array(np.zeros(held.num_rows, np.int64))))

    return ordered.mapInArrow(run, "word string, near string, near_n long")


# Groups


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: follow ``(word, form)`` to the last, at most ``steps`` steps away."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root")))
    return roots


def group_variants(
    docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that ``count_words`` finds.

    ``n_near`` is the number of near words.  ``form`` is the most frequent of them (ties:
    the first in code-point order) if it occurs at least ``ratio`` times as often as
    the word, else null; ``form_n`` is how often it occurs.  ``root`` is where the
    forms lead in the end, the word itself if it has none.  ``ratio`` is 2 or more.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = cut_lineage(count_words(docs, text_column, shortest, least))
    near = near_pairs(words, block_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    wins = -F.col("best.less") >= ratio * F.col("n")
    told = words.join(near, "word", "left").select(
        "word",
        F.when(wins, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, -F.col("best.less")).alias("form_n"),
    )
    told = cut_lineage(told)
    # Each form is at least ``ratio`` times as frequent as the word before, so chains are short.
    most = told.agg(F.max("n")).first()[0] or 1
    roots = _roots(told.where("form is not null"), 1 + int(math.log(most, ratio)))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
