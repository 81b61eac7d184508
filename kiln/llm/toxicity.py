"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, a
document the mean of its words, and two class weights turn that into a
probability.  Vectors and weights are trained jointly.  A misspelling shares
most n-grams with the word it comes from, so it scores alike although it was
never seen.

Everything between the vectors and the class weights is linear.  For scoring,
each n-gram therefore needs one number only, and each distinct word of a batch
is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import LOWER, NOT_SPACE, Words, row_sums, slices, split_words, text_bytes, word_codes

EDGE = ord(" ")


@dataclass(frozen=True)
class TrainingOptions:
    """``sample_bytes`` bounds the text of each class that the model is fitted on."""

    sample_bytes: int = 6 << 20
    buckets: int = 1 << 18
    dimensions: int = 4
    least_signal: float = 5.0
    steps: int = 240
    batch: int = 128
    scale: float = 100.0
    rate: float = 0.02
    decay: float = 0.01
    sizes: tuple[int, ...] = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket, and the score of a text without words."""

    weights: np.ndarray
    bias: float
    sizes: tuple[int, ...]


def subwords(words: pa.Array, buckets: int, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word and of the word itself; ``rows`` bounds those of word i."""
    if not len(words):
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy(zero_copy_only=False).astype(np.int64)
    data, _ = text_bytes(words)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.uint64)

    ends = np.cumsum(lengths + 2)
    starts = ends - lengths - 2
    text = np.full(ends[-1] + max(sizes), EDGE, np.uint64)
    text[np.arange(len(characters)) + 2 * np.repeat(np.arange(len(words)), lengths) + 1] = characters
    end = np.repeat(ends, lengths + 2)
    at = np.arange(ends[-1])

    grams = np.zeros((len(at), len(sizes) + 1), np.uint64)
    valid = np.zeros(grams.shape, bool)
    rolling = np.zeros(len(at), np.uint64)
    for k in range(max(sizes)):
        rolling = rolling * np.uint64(0x100000001B3) + text[k : k + len(at)]
        if k + 1 in sizes:
            column = sizes.index(k + 1)
            grams[:, column] = rolling + np.uint64(k + 1)
            valid[:, column] = at + k + 1 <= end
    # The word as a whole: its characters weighted by their place.
    powers = np.cumprod(np.full(int(lengths.max()) + 2, 0x9E3779B97F4A7C15, np.uint64))
    spread = (text[: len(at)] + np.uint64(1)) * powers[at - np.repeat(starts, lengths + 2)]
    grams[starts, -1] = np.add.reduceat(spread, starts)
    valid[starts, -1] = True

    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    rows = np.append(0, np.cumsum(valid.sum(axis=1))[ends - 1])
    return (grams[valid] >> np.uint64(40)).astype(np.int64) % buckets, rows


def _all_subwords(words: pa.Array, options: TrainingOptions) -> tuple[np.ndarray, np.ndarray]:
    """``subwords`` of a long list, some words at a time to save memory."""
    parts = [subwords(words.slice(at, 20_000), options.buckets, options.sizes) for at in range(0, len(words), 20_000)]
    sizes = np.concatenate([np.diff(rows) for _, rows in parts])
    return np.concatenate([grams.astype(np.int32) for grams, _ in parts]), np.append(0, np.cumsum(sizes))


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(LOWER[data], offsets, NOT_SPACE)


def _members(rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of everything that ``rows`` assigns to the chosen groups, and how many each has."""
    counts = rows[chosen + 1] - rows[chosen]
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(rows[chosen] - first, counts), counts


def _sums(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` with each key from 0 to ``size``."""
    return np.column_stack([np.bincount(keys, weights=column, minlength=size) for column in values.T])


def train(texts: pa.Array, toxic: np.ndarray, share: float, options: TrainingOptions) -> ToxicityModel:
    """Fit vectors and class weights by gradient descent over all given texts.

    ``share`` is the part of toxic texts in the whole labelled set.  Both
    classes weigh alike in training, and the bias is then set back to ``share``.
    """
    words = _words(texts)
    if len(np.unique(toxic)) < 2 or not len(words.starts):
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return ToxicityModel(np.zeros(options.buckets, np.float32), float(odds), options.sizes)
    codes, vocabulary = word_codes(words.values)
    grams, gram_rows = _all_subwords(vocabulary, options)
    counts = np.diff(words.rows)
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * len(vocabulary) + codes)
    text, word = pairs // len(vocabulary), pairs % len(vocabulary)
    per_text = np.bincount(text, minlength=len(counts))[:, None]
    per_word = np.diff(gram_rows)[:, None]

    # Only n-grams that clearly differ between the classes get a vector; chance ones would be learnt by heart.
    owner = np.repeat(np.arange(len(vocabulary), dtype=np.int32), per_word[:, 0])
    sizes = np.bincount(toxic, minlength=2)
    held = [np.bincount(word[toxic[text] == label], minlength=len(vocabulary)) for label in (0, 1)]
    held = [np.bincount(grams, counted[owner], options.buckets) for counted in held]
    spread = np.sqrt((held[0] + held[1]) / len(toxic) * (1 / sizes).sum())
    telling = np.flatnonzero(np.abs(held[1] / sizes[1] - held[0] / sizes[0]) > options.least_signal * spread)
    known = np.isin(grams, telling)
    grams, owner = np.searchsorted(telling, grams[known]), owner[known]
    gram_rows = np.searchsorted(owner, np.arange(len(vocabulary) + 1))
    useful = np.diff(gram_rows)[word] > 0
    text, word = text[useful], word[useful]
    text_rows = np.searchsorted(text, np.arange(len(counts) + 1))

    random = np.random.default_rng(7)
    vectors = np.zeros((len(telling), options.dimensions))
    classes = random.normal(0, 1, (options.dimensions, 2))
    bias = np.zeros((1, 2))
    target = np.eye(2)[toxic]
    balance = (0.5 * len(toxic) / sizes)[toxic][:, None]
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (vectors, classes, bias)]
    everything = np.arange(len(toxic))
    for step in range(1, options.steps + 1):
        batch = random.choice(everything, min(options.batch, len(everything)), replace=False)
        held, word_counts = _members(text_rows, batch)
        used, local = np.unique(word[held], return_inverse=True)
        inner, gram_counts = _members(gram_rows, used)
        of_word, of_text = np.repeat(np.arange(len(used)), gram_counts), np.repeat(np.arange(len(batch)), word_counts)
        meaning = _sums(of_word, vectors[grams[inner]], len(used)) / per_word[used]
        average = options.scale * _sums(of_text, meaning[local], len(batch)) / np.maximum(per_text[batch], 1)
        logits = average @ classes + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target[batch]) * balance[batch] / len(batch)
        to_texts = options.scale * error @ classes.T / np.maximum(per_text[batch], 1)
        to_words = _sums(local, to_texts[of_text], len(used)) / per_word[used]
        to_vectors = _sums(grams[inner], to_words[of_word], len(telling))
        slopes = (to_vectors, average.T @ error, error.sum(axis=0, keepdims=True))
        for (values, mean, square), slope in zip(state, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            values -= options.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            values *= 1 - options.rate * options.decay
    weights = np.zeros(options.buckets, np.float32)
    weights[telling] = options.scale * vectors @ (classes[:, 1] - classes[:, 0])
    prior = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    return ToxicityModel(weights, float(bias[0, 1] - bias[0, 0] + prior), options.sizes)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; texts without words get the model's bias alone."""
    words = _words(texts)
    codes, vocabulary = word_codes(words.values)
    grams, rows = subwords(vocabulary, len(model.weights), model.sizes)
    meaning = row_sums(model.weights[grams], rows) / np.maximum(np.diff(rows), 1)
    text = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    pairs = np.unique(text * max(1, len(vocabulary)) + codes)
    text, word = pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary))
    average = np.bincount(text, meaning[word], len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
    return 1 / (1 + np.exp(-np.clip(average + model.bias, -40, 40)))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    options: TrainingOptions = TrainingOptions(),
) -> ToxicityModel:
    """Train on labelled documents: all of them, or a random sample of ``sample_bytes`` of text per class.

    The sample depends on the ids only.  Rows with a null label, id or text are
    left out.  With no label of one class, every text scores the share of toxic labels.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1)).distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text != ''")
    lengths = texts.select("id", F.octet_length("text").alias("bytes")).join(known, "id")
    found = lengths.groupBy("toxic").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).collect()
    total, rows = [0, 0], [0, 0]
    for row in found:
        total[row["toxic"]], rows[row["toxic"]] = row["bytes"], row["rows"]
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    keep = [min(1.0, options.sample_bytes / max(1, size)) for size in total]
    chosen = lengths.where(draw < F.when(F.col("toxic") == 1, keep[1]).otherwise(keep[0])).select("id", "toxic").distinct()
    # Each chosen text has a byte at least, so the sample's bound also bounds how many ids are sent out.
    sample = texts.join(F.broadcast(chosen), "id").select("id", "text", "toxic")
    share = rows[1] / max(1, sum(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.select(["text", "toxic"]) for batch in batches]
        table = pa.Table.from_batches(parts, schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        column = pa.concat_arrays(table["text"].chunks) if parts else pa.array([], pa.string())
        model = train(column, table["toxic"].to_numpy().astype(np.int64), share, options)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # The sample fits one task, which returns the model only.
    ordered = sample.repartition(1).sortWithinPartitions("id", "text")
    fitted = ordered.mapInArrow(run, "weights binary, bias double").first()
    if fitted is None:
        return train(pa.array([], pa.string()), np.empty(0, np.int64), share, options)
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"], options.sizes)


def score_documents(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, score)`` for every row; null and empty texts are scored as well."""
    ids = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "score": score_texts(part.column("text"), model)})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {ids}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay as they are."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield part.filter(pa.array(score_texts(part.column(place), model) < threshold))

    return docs.mapInArrow(run, docs.schema)
