"""Hashed maximum-entropy language model with a softmax factored by classes of words.

The probability of a word is that of its class given the words before it, times
that of the word within its class given the same words.  The most frequent words
are classes of their own; all others share classes by how they begin, which
tells languages and word forms apart.

* Both factors are chains of choices between two halves: first of the classes,
  then of the words of a class, down to leaves that a few words share.  Each
  choice is a softmax over two sides, so nothing has to be summed over the vocabulary.
* Without a history, a choice follows the word counts.  Weights move it, one for
  each choice and feature of the history: the last word, the word before it alone
  (a skip), and both together.  They are hashed into one table, which grows with
  the number of distinct words.
* Words that still share a leaf are told apart by relative frequency with one added.
  Each leaf keeps one place for unknown words.

Word counts cover all training texts.  Weights are trained by gradient steps in
every task over all tokens of its own texts; after each round the changes of the
tasks that used a weight are averaged, weighted by tokens, and sent out again.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import LOWER, NOT_SPACE, row_sums, slices, split_words, text_bytes, word_codes
from kiln.llm.blocks import (
    answer_words,
    group_count,
    id_arrow_type,
    pack,
    pack_words,
    split_into_blocks,
    unpack,
    unpack_words,
    word_groups,
)
from kiln.session import cut_lineage

FEATURES = 3
#: Tokens scored, and weights changed, at once: few enough to stay in the processor's cache.
SCORED_AT_ONCE = 1 << 11
UPDATED_AT_ONCE = 1 << 12
#: One of the choices that lead to a word: its part of the places of its weights, the side taken, and the odds without a history.
CHOICE = np.dtype([("hash", np.uint64), ("side", np.float32), ("odds", np.float32)])
#: Values of a long array that travel in one row.
PIECE = 1 << 18
WEIGHTS_PER_WORD = 4
#: Distinct words that share a leaf in a large corpus; a small one has at least LEAST_LEAVES in each class.
WORDS_PER_LEAF = 32
LEAST_LEAVES = 512


@dataclass(frozen=True)
class ModelOptions:
    """How words are put into classes, and how the model is trained."""

    frequent: int = 40
    shared: int = 24
    rounds: int = 2
    stride: int = 1
    batch: int = 1 << 11
    rate: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Counts of the training tokens, the frequent words, and the weights of the choices.

    Class 0 is the end of a text, the next ones are the frequent words, the
    rest the shared classes.  ``leaves`` has a row for each shared class: the sum
    of counts plus one over the words of each leaf, and its place for unknown words.
    """

    tokens: int
    distinct: int
    texts: int
    words: list[bytes]
    counts: np.ndarray
    leaves: np.ndarray
    #: What the place for unknown words in each leaf counts.
    unknown: float
    #: Kept and sent in half precision, trained and applied in single.
    weights: np.ndarray


def _text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets, NOT_SPACE)
    return words.values, words.rows


def _word_keys(words: pa.Array, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the shared class that its first two bytes stand for."""
    data, offsets = text_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.uint64)
    spread = (data + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x2545F4914F6CDD1D))
    spread ^= spread >> np.uint64(32)
    hashed = np.add.reduceat(spread, starts) * np.uint64(0xBF58476D1CE4E5B9)
    begin = np.zeros(len(starts), np.uint64)
    for k in range(2):
        letter = np.where(sizes > k, data[np.minimum(starts + k, len(data) - 1)], 0).astype(np.uint64)
        begin = begin * np.uint64(257) + letter
    begin = (begin + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(29)), ((begin >> np.uint64(40)) % np.uint64(shared)).astype(np.int64)


# Counting


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Counts of all words, as packed lists by word group: ``part, sizes, words, counts, total, distinct``."""
    groups = group_count(docs)
    columns = ("part", "sizes", "words", "counts")
    schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in columns[1:])])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 16 << 20):
            lists = []
            for piece in slices([part], "text"):
                codes, words = word_codes(_text_words(piece.column("text"))[0])
                lists.append(pa.table({"word": words, "times": np.bincount(codes, minlength=len(words))}))
            total = pa.concat_tables(lists).group_by("word").aggregate([("times", "sum")]).combine_chunks()
            words, times = total["word"].combine_chunks(), total["times_sum"].to_numpy()
            for group, chosen in word_groups(words, groups):
                row = {"part": group, **pack_words(words.take(pa.array(chosen))), "counts": pack(times[chosen])}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    def merged(group: int, counts: dict[bytes, int]) -> pa.RecordBatch:
        words, times = pa.array(list(counts), pa.large_binary()), np.array(list(counts.values()), np.int64)
        # Counts beyond 32 bits are kept in two halves.
        halves = np.concatenate([times & 0xFFFFFFFF, times >> 32])
        row = {"part": group, **pack_words(words), "counts": pack(halves), "total": int(times.sum()), "distinct": len(times)}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([*schema, ("total", pa.int64()), ("distinct", pa.int64())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, counts = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != group:
                    if counts:
                        yield merged(group, counts)
                    group, counts = row["part"], {}
                for word, times in zip(unpack_words(row), unpack(row["counts"]).tolist(), strict=True):
                    counts[word] = counts.get(word, 0) + times
        if counts:
            yield merged(group, counts)

    types = "part int, sizes binary, words binary, counts binary"
    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(local, types)
    dealt = parts.repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(add, f"{types}, total long, distinct long")


def _times(counts: bytes) -> np.ndarray:
    """The counts that a row of ``count_words`` holds."""
    low, high = np.split(unpack(counts).astype(np.int64), 2)
    return low + (high << 32)


def _frequent_words(counts: DataFrame, number: int) -> list[tuple[bytes, int]]:
    """The ``number`` most frequent words; each group of words names its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ranked = sorted(zip((-_times(row["counts"])).tolist(), unpack_words(row), strict=True))[:number]
                first = [{"word": word, "times": -times} for times, word in ranked]
                yield pa.RecordBatch.from_pylist(first, schema=pa.schema([("word", pa.binary()), ("times", pa.int64())]))

    named = counts.select("sizes", "words", "counts").mapInArrow(run, "word binary, times long")
    return [(bytes(row["word"]), row["times"]) for row in named.orderBy(F.desc("times"), "word").limit(number).collect()]


def _leaf_masses(counts: DataFrame, frequent: list[bytes], shared: int, leaves: int, unknown: float) -> np.ndarray:
    """For each leaf of each shared class, the sum of counts plus one over its words, and its place for unknown words."""
    apart = pa.array(frequent, pa.large_binary())
    schema = pa.schema([("piece", pa.int64()), ("leaf", pa.binary()), ("mass", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = pa.array(unpack_words(row), pa.large_binary())
                rest = ~pc.is_in(words, value_set=apart).to_numpy(zero_copy_only=False)
                keys, classes = _word_keys(words, shared)
                leaf, mass = (classes * leaves + _leaf(keys, leaves))[rest], (_times(row["counts"]) + 1.0)[rest]
                for piece in np.unique(leaf // PIECE).tolist():
                    own = leaf // PIECE == piece
                    found = {"piece": piece, "leaf": (leaf[own] % PIECE).tobytes(), "mass": mass[own].tobytes()}
                    yield pa.RecordBatch.from_pylist([found], schema=schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held = sums.setdefault(row["piece"], np.zeros(PIECE))
                held += np.bincount(np.frombuffer(row["leaf"], np.int64), np.frombuffer(row["mass"]), PIECE)
        for piece, mass in sums.items():
            yield pa.RecordBatch.from_pylist([{"piece": piece, "mass": mass.tobytes()}], schema=schema)

    types = "piece long, leaf binary, mass binary"
    rows = counts.select("sizes", "words", "counts").mapInArrow(run, types).repartition("piece").mapInArrow(add, types)
    masses = np.full(shared * leaves, unknown, np.float32)
    for row in rows.select("piece", "mass").toLocalIterator():
        span = masses[row["piece"] * PIECE : (row["piece"] + 1) * PIECE]
        span += np.frombuffer(row["mass"])[: len(span)].astype(np.float32)
    return masses.reshape(shared, leaves)


# Choices


def _leaf(keys: np.ndarray, leaves: int) -> np.ndarray:
    return ((keys >> np.uint64(8)) % np.uint64(leaves)).astype(np.int64)


class Choices:
    """The choices that lead to each word: their numbers, the sides taken, and the odds without a history."""

    def __init__(self, model: LanguageModel):
        self.words, (self.shared, self.leaves) = pa.array(model.words, pa.large_binary()), model.leaves.shape
        self.depth = self.leaves.bit_length() - 1
        single = np.concatenate([[model.texts], model.counts]) + 1.0
        masses = [*single.tolist(), *model.leaves.sum(axis=1, dtype=float).tolist()]
        self.within = -np.log10(np.concatenate([single.astype(np.float32), model.leaves.ravel()]))

        # The two lightest groups of classes join first, so common words need few choices.
        heap = [(mass, k, [k]) for k, mass in enumerate(masses)]
        heapq.heapify(heap)
        paths, odds = [[] for _ in masses], np.zeros(len(masses) + model.leaves.size, np.float32)
        for choice in range(len(masses) - 1):
            left, right = heapq.heappop(heap), heapq.heappop(heap)
            odds[choice] = math.log(right[0] / left[0])
            for side, group in enumerate((left, right)):
                for k in group[2]:
                    paths[k].append((choice, side))
            heapq.heappush(heap, (left[0] + right[0], len(masses) + choice, left[2] + right[2]))
        longest = max(map(len, paths))
        padded = [path + [(-1, 0)] * (longest - len(path)) for path in paths]
        self.top = np.array(padded, np.int64).reshape(len(masses), longest, 2)

        # Choice 2**level + n of a class halves the n-th part of its leaves.
        halves, inner = model.leaves, odds[len(masses) :].reshape(model.leaves.shape)
        for level in reversed(range(self.depth)):
            left, right = halves[:, ::2], halves[:, 1::2]
            inner[:, 1 << level : 2 << level] = np.log(right / left)
            halves = left + right
        self.odds = odds

    def of(self, distinct: pa.Array) -> tuple[np.ndarray, ...]:
        """For an end and then each word: bounds of its choices, the choices, and its part of its leaf."""
        keys, classes = _word_keys(distinct, self.shared)
        known = pc.index_in(distinct, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False)
        first = 1 + len(self.words)
        leaf = np.append(0, _leaf(keys, self.leaves))
        own = np.append(0, np.where(known >= 0, known + 1, classes + first))
        inside = own >= first
        level = np.arange(self.depth)
        start = len(self.top) + (own - first) * self.leaves
        below = start[:, None] + (1 << level) + (leaf[:, None] >> (self.depth - level))
        choices = np.hstack([self.top[own, :, 0], np.where(inside[:, None], below, -1)])
        sides = np.hstack([self.top[own, :, 1], (leaf[:, None] >> (self.depth - 1 - level)) & 1])
        used = choices >= 0
        within = self.within[np.where(inside, first + (own - first) * self.leaves + leaf, own)]
        taken = np.empty(used.sum(), CHOICE)
        taken["hash"] = choices[used].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        taken["side"], taken["odds"] = sides[used], self.odds[choices[used]]
        return np.append(0, np.cumsum(used.sum(axis=1))), taken, within


def _tokens(
    codes: np.ndarray, distinct: pa.Array, rows: np.ndarray, shared: int, first: int = 0, stride: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and history features of every ``stride``-th token, and the bounds of each text's tokens.

    Texts are given by the codes of their words.  Each has an end after its
    words; the end is word 0, and each code counts one more.
    """
    keys = _word_keys(distinct, shared)[0]
    bounds = rows + np.arange(len(rows))
    word = np.zeros(bounds[-1], np.int64)
    key = np.zeros(bounds[-1] + 2, np.uint64)
    at = np.arange(len(codes)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    word[at] = codes + 1
    key[at + 2] = keys[codes]
    # Ends (0) stand before each text, so no history reaches into the text before.
    token = np.arange(first, bounds[-1], stride)
    place = token - bounds[np.searchsorted(bounds, token, side="right") - 1]
    last, skipped = np.where(place >= 1, key[token + 1], 0), np.where(place >= 2, key[token], 0)
    features = np.stack([last, skipped, last * np.uint64(31) + skipped * np.uint64(0x9E3779B97F4A7C15)])
    features += np.arange(1, FEATURES + 1, dtype=np.uint64)[:, None]
    features *= np.uint64(0xD6E8FEB86659FD93)
    return word[token], features ^ (features >> np.uint64(32)), bounds


def _chosen(
    words: np.ndarray, features: np.ndarray, choices: tuple[np.ndarray, ...], weights: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """All choices of the tokens: where each token's begin, places of their weights by feature, sides taken, and log odds."""
    bounds, taken, _ = choices
    first = bounds[words]
    sizes = bounds[words + 1] - first
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(first - starts, sizes)
    at += np.arange(len(at))
    taken = taken.take(at)
    total, places = taken["odds"].copy(), []
    shift = np.uint64(65 - len(weights).bit_length())
    for feature in features:
        place = np.repeat(feature, sizes)
        place ^= taken["hash"]
        place *= np.uint64(0xBF58476D1CE4E5B9)
        place >>= shift
        places.append(place.view(np.int64))
        total += weights.take(places[-1]).real
    return starts, places, taken["side"], total


def _descend(learnt: np.ndarray, places: list[np.ndarray], error: np.ndarray, rate: float) -> None:
    """One gradient step on a batch of choices; a weight's steps shrink as its gradients add up.

    ``learnt`` holds weights as real parts and the sums of their squared gradients
    as imaginary parts: most time goes into reaching a place, so each is reached once.
    """
    bits = len(error).bit_length()
    for row in places:
        # Sorted by place, then by position in the batch: the gradients of a place lie side by side.
        order = row << bits
        order |= np.arange(len(row))
        order.sort()
        slopes = error.take(order & ((1 << bits) - 1))
        order >>= bits
        new = np.append(True, order[1:] != order[:-1])
        again = np.flatnonzero(~new)
        spots, sums = order[new], slopes[new]
        np.add.at(sums, again - np.arange(1, len(again) + 1), slopes[again])
        for start in range(0, len(spots), UPDATED_AT_ONCE):
            spot, slope = spots[start : start + UPDATED_AT_ONCE], sums[start : start + UPDATED_AT_ONCE]
            held = learnt.take(spot)
            square = held.imag + slope * slope
            held.imag = square
            held.real -= rate * slope / np.sqrt(square + 1)
            learnt[spot] = held


def _train_round(docs: DataFrame, model: LanguageModel, options: ModelOptions) -> np.ndarray:
    """Weights after every task has gone through its texts once, averaged over the tasks that used them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, learnt, seen = Choices(model), model.weights.astype(np.complex64), 0
        for part in slices(batches, "text"):
            values, rows = _text_words(part.column("text"))
            codes, distinct = word_codes(values)
            words, features, _ = _tokens(codes, distinct, rows, options.shared, seen % options.stride, options.stride)
            choices = tree.of(distinct)
            for start in range(0, len(words), options.batch):
                span = slice(start, start + options.batch)
                _, places, sides, odds = _chosen(words[span], features[:, span], choices, learnt)
                _descend(learnt, places, 1 / (1 + np.exp(-odds)) - sides, options.rate)
            seen += len(words)
        if seen:
            weights = learnt.real - model.weights
            for piece, start in enumerate(range(0, len(weights), PIECE)):
                row = {"piece": piece, "part": weights[start : start + PIECE].astype(np.float16).tobytes(), "seen": seen}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                change = np.frombuffer(row["part"], np.float16).astype(float)
                held = sums.setdefault(row["piece"], np.zeros((2, len(change))))
                held += np.stack([change, change != 0]) * row["seen"]
        for piece, (change, seen) in sums.items():
            mean = (change / np.maximum(seen, 1)).astype(np.float16)
            yield pa.RecordBatch.from_pylist([{"piece": piece, "part": mean.tobytes()}], schema=schema)

    schema = pa.schema([("piece", pa.int64()), ("part", pa.binary()), ("seen", pa.int64())])
    types = "piece long, part binary, seen long"
    # One learner a core: each sees much text, and the weights travel once a core, however long the input.
    learners = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    weights = model.weights.copy()
    for row in learners.mapInArrow(run, types).repartition("piece").mapInArrow(average, types).toLocalIterator():
        weights[row["piece"] * PIECE : (row["piece"] + 1) * PIECE] += np.frombuffer(row["part"], np.float16)
    return weights


def _power_of_two(least: float) -> int:
    return 1 << max(0, math.ceil(math.log2(max(least, 1))))


def train(docs: DataFrame, text_column: str = "text", options: ModelOptions = ModelOptions()) -> tuple[LanguageModel, DataFrame]:
    """Count and train on all rows of ``docs``; returns the model and the stored word counts.

    Each round of training takes its own share of the texts, so each text is
    used once.  Null texts are empty; an empty table gives a model without words.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = cut_lineage(count_words(texts))
    sums = counts.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("v")).first()
    number = texts.count()
    frequent = _frequent_words(counts, options.frequent)
    words, times = [word for word, _ in frequent], np.array([times for _, times in frequent], np.int64)
    size = _power_of_two(max(LEAST_LEAVES, sums["v"] / options.shared / WORDS_PER_LEAF))
    # Unknown words are expected as often as one occurrence of every known word.
    unknown = max(sums["v"], 1) / (options.shared * size)
    leaves = _leaf_masses(counts, words, options.shared, size, unknown)

    distinct = sums["v"] + (number > 0)
    start = np.zeros(_power_of_two(max(1 << 12, WEIGHTS_PER_WORD * distinct)), np.float16)
    model = LanguageModel(sums["n"] + number, distinct, number, words, times, leaves, unknown, start)
    for turn in range(options.rounds if number else 0):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(options.rounds)) == turn)
        model = replace(model, weights=_train_round(share, model, options))
    return model, counts


def history_scores(
    codes: np.ndarray, distinct: pa.Array, rows: np.ndarray, weights: np.ndarray, tree: Choices
) -> np.ndarray:
    """Log10 probability of each text, less what the counts of its words add."""
    words, features, bounds = _tokens(codes, distinct, rows, tree.shared)
    choices = tree.of(distinct)
    scores = choices[-1][words].astype(float)
    for start in range(0, len(words), SCORED_AT_ONCE):
        span = slice(start, start + SCORED_AT_ONCE)
        starts, _, sides, odds = _chosen(words[span], features[:, span], choices, weights)
        scores[span] -= np.add.reduceat(np.log1p(np.exp(odds * (1 - 2 * sides))), starts) / math.log(10)
    return row_sums(scores, bounds)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    counts: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` for every row, in log10.

    Words are lower-cased (A-Z) and separated by ASCII white space; each text,
    also an empty or null one, closes with an end token.  ``n_known`` tokens
    occur in the training texts.  ``base_score`` is that of word frequencies
    alone with one added, ``score`` that of the model.
    """
    id_type, arrow_id = docs.schema[id_column].dataType.simpleString(), id_arrow_type(docs, id_column)
    base = math.log10(model.tokens + model.distinct + 1)

    def prepare():
        tree, weights = Choices(model), model.weights.astype(np.float32)

        def split(texts: pa.Array):
            words, rows = _text_words(texts)
            codes, distinct = word_codes(words)
            encoded = pa.DictionaryArray.from_arrays(pa.array(codes, pa.int32()), distinct)
            return encoded, rows, history_scores(codes, distinct, rows, weights, tree)

        return split

    def counter():
        group, known = None, {}

        def answer(row: dict) -> tuple[np.ndarray, np.ndarray] | None:
            nonlocal group, known
            if row["part"] != group:
                group, known = row["part"], {}
            if row["block"] is None:
                known = dict(zip(unpack_words(row), _times(row["codes"]).tolist(), strict=True))
                return None
            found = np.array([known.get(word, 0) for word in unpack_words(row)], np.int64)
            halves = np.column_stack([found & 0xFFFFFFFF, found >> 32])
            return np.full(len(found), 2), halves.ravel()

        return answer

    def finish(row: dict, sizes: np.ndarray, starts: np.ndarray, halves: np.ndarray) -> Iterator[pa.RecordBatch]:
        times = halves[starts].astype(np.int64) + (halves[starts + 1].astype(np.int64) << 32)
        codes, lengths = unpack(row["codes"]), unpack(row["counts"]).astype(np.int64)
        bounds = np.append(0, np.cumsum(lengths))
        common = row_sums(np.log10(times + 1.0)[codes], bounds) + math.log10(model.texts + 1)
        known = row_sums((times > 0)[codes], bounds)
        yield pa.RecordBatch.from_pydict(
            {
                "id": pa.array(row["ids"], arrow_id),
                "n_tokens": lengths + 1,
                "n_known": known + (model.texts > 0),
                "base_score": common - (lengths + 1) * base,
                "score": common + (lengths - known) * math.log10(model.unknown) + np.array(row["numbers"]),
            }
        )

    asked = split_into_blocks(docs, id_column, text_column, prepare, group_count(docs))
    told = counts.select("part", "sizes", "words", F.col("counts").alias("codes"))
    types = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return answer_words(asked.unionByName(told, allowMissingColumns=True), id_type, arrow_id, counter, finish, types)
