"""Find and remove benchmark passages in training documents.

Every shard of documents gets an index of its word sequence, and all test
phrases are searched in it at once.  A phrase is ``window`` consecutive words
of a benchmark item, or the whole item where it is shorter.  Occurrences are
merged into the spans of text to remove.

The phrases travel to the documents, never the other way round.  They are built
and sent a few blocks of bounded size at a time.  A benchmark of more blocks takes
further passes over the documents, so neither the driver nor a task ever
holds all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import ALPHANUMERIC, LOWER, Words, row_sums, runs, slices, split_words, text_bytes, word_codes
from kiln.llm.passages import PassageIndex
from kiln.session import cut_lineage

#: Bytes of benchmark text whose phrases are searched together.
BLOCK_BYTES = 2 << 20
#: Blocks that are held in memory and searched in one pass over the documents.
BLOCKS_PER_PASS = 4


class Phrases(NamedTuple):
    """Distinct phrases as word codes, and the items that hold each of them."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(LOWER[data], offsets, ALPHANUMERIC)


def build_phrases(ids: list[str], texts: list[str | None], window: int) -> Phrases:
    """All phrases of some benchmark items; an item without words has none."""
    words = _words(pa.array(texts, pa.string()))
    codes, vocabulary = word_codes(words.values)
    holders: dict[tuple[int, ...], set[str]] = {}
    for item, start, end in zip(ids, words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
        sequence = (codes[start:end] + 1).tolist()
        for at in range(max(1, len(sequence) - window + 1) if sequence else 0):
            holders.setdefault(tuple(sequence[at : at + window]), set()).add(item)
    lengths = np.array([len(phrase) for phrase in holders], np.int64)
    table = np.zeros((len(holders), window), np.int64)
    for row, phrase in enumerate(holders):
        table[row, window - len(phrase) :] = phrase
    return Phrases(vocabulary, table, lengths, [sorted(items) for items in holders.values()])


def search_texts(words: Words, phrases: Phrases) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie in an occurrence of a phrase, and the items found in each text."""
    found: list[set[str]] = [set() for _ in range(len(words.rows) - 1)]
    change = np.zeros(len(words.starts) + 1, np.int64)
    if len(phrases.lengths) and len(words.starts):
        codes = pc.index_in(words.values, value_set=phrases.vocabulary).fill_null(-1).to_numpy() + 1
        index = PassageIndex(codes, words.rows, len(phrases.vocabulary), int(phrases.lengths.min()))
        phrase, start = index.find(phrases.codes, phrases.lengths)
        np.add.at(change, start, 1)
        np.add.at(change, start + phrases.lengths[phrase], -1)
        text = np.searchsorted(words.rows, start, side="right") - 1
        for pair in np.unique(text * len(phrases.items) + phrase).tolist():
            found[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
    return np.cumsum(change[:-1]) > 0, found


def phrase_passes(
    benchmark: DataFrame, id_column: str, text_column: str, window: int, block_bytes: int, per_pass: int
) -> list[Callable[[], list[Phrases]]]:
    """For each pass over the documents, what builds its phrases: ``per_pass`` blocks of about ``block_bytes`` of text.

    Items are never split.
    """
    items = benchmark.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
        F.col(text_column).alias("text"),
    ).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0)).alias("size")).first()["size"]
    blocks = size // block_bytes + 1

    def build(numbers: range) -> list[Phrases]:
        built = []
        for block in numbers:
            rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
            built.append(build_phrases([row["id"] for row in rows], [row["text"] for row in rows], window))
        return built

    return [partial(build, range(first, min(first + per_pass, blocks))) for first in range(0, blocks, per_pass)]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """One row ``(id, n_words, n_hit, items, spans)`` per document.

    Words are lower-cased (A-Z) runs of digits, letters a-z and non-ASCII
    characters.  ``n_hit`` counts the words inside any occurrence of a phrase,
    ``items`` lists the benchmark items found as sorted strings, and ``spans``
    the UTF-8 byte ranges to remove.  Null and empty texts have no words.
    Items with a null id are searched under the name ``""``.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names = ["id", "n_words", "n_hit", "items", "spans"]
    types = f"id {ids}, n_words long, n_hit long, items array<string>, spans array<struct<start: bigint, end: bigint>>"

    def search(blocks: list[Phrases], final: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                known = part.select(["items", "spans"]).to_pylist() if "items" in part.schema.names else []
                hit, items, spans = _found(part.column("text"), blocks, known)
                columns = [
                    part.column("id"),
                    pa.array(np.diff(hit.rows)),
                    pa.array(row_sums(hit.flags, hit.rows)),
                    pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in cut] for cut in spans], spans_type),
                ]
                if final:
                    yield pa.RecordBatch.from_arrays(columns, names)
                else:
                    yield pa.RecordBatch.from_arrays([*columns, part.column("text")], [*names, "text"])

        return run

    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    *earlier, last = phrase_passes(benchmark, item_column, item_text_column, window, block_bytes, blocks_per_pass)
    for build in earlier:
        # What a pass has found travels with the texts to the next one.
        found = cut_lineage(found.mapInArrow(search(build(), False), f"{types}, text string"))
    return found.mapInArrow(search(last(), True), types)


class Hits(NamedTuple):
    """A flag for each word, and the bounds of each text's words."""

    flags: np.ndarray
    rows: np.ndarray


def _found(
    texts: pa.Array, blocks: list[Phrases], known: Sequence[dict] = ()
) -> tuple[Hits, list[set[str]], list[list[tuple[int, int]]]]:
    """Hit words, items and byte spans of every text, over all blocks of phrases.

    ``known`` gives the items and spans that an earlier pass has found in each text.
    """
    words = _words(texts)
    flags = np.zeros(len(words.starts), bool)
    items: list[set[str]] = [set(row["items"]) for row in known] or [set() for _ in range(len(texts))]
    _, offsets = text_bytes(texts)
    for row, found in enumerate(known):
        first, end = words.rows[row : row + 2]
        for span in found["spans"]:
            inside = np.searchsorted(words.starts[first:end], offsets[row] + np.array([span["start"], span["end"]]))
            flags[first + inside[0] : first + inside[1]] = True
    for phrases in blocks:
        hit, found = search_texts(words, phrases)
        flags |= hit
        for held, more in zip(items, found, strict=True):
            held |= more
    first, last = runs(flags, words.rows)
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    text = np.searchsorted(words.rows, first, side="right") - 1
    starts, ends = words.starts[first] - offsets[text], words.ends[last - 1] - offsets[text]
    for row, start, end in zip(text.tolist(), starts.tolist(), ends.tolist(), strict=True):
        spans[row].append((start, end))
    return Hits(flags, words.rows), items, spans


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given UTF-8 byte ranges."""
    raw, at, kept = text.encode(), 0, []
    for start, end in spans:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """``docs`` with all benchmark passages cut out of the texts.

    All other columns stay.  A document without passages keeps its text to the
    byte; one that has no words left goes.  What stands on both sides of a cut
    is searched again, so no passage remains.
    """
    size = F.coalesce(F.sum(F.octet_length(text_column).cast("long") + 1), F.lit(0))
    passes = phrase_passes(benchmark, item_column, item_text_column, window, block_bytes, blocks_per_pass)
    if len(passes) == 1:
        return _without(docs, passes[0](), text_column)
    left, before = docs.agg(size).first()[0], None
    # A later pass's cut can join the two halves of a phrase of an earlier one, so they go on until none cuts.
    while left != before:
        for build in passes:
            docs = cut_lineage(_without(docs, build(), text_column))
        left, before = docs.agg(size).first()[0], left
    return docs


def _without(docs: DataFrame, blocks: list[Phrases], text_column: str) -> DataFrame:
    """``docs`` with all phrases of some blocks cut out."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            texts, left = part.column(place), np.ones(part.num_rows, bool)
            pending = np.arange(part.num_rows)
            changed = {}
            while len(pending):
                column = texts if not changed else pa.array([changed[i] for i in pending.tolist()], texts.type)
                hit, _, spans = _found(column, blocks)
                cut = [k for k, ranges in enumerate(spans) if ranges]
                words = np.diff(hit.rows) - row_sums(hit.flags, hit.rows)
                for k in cut:
                    changed[int(pending[k])] = cut_spans(column[k].as_py(), spans[k])
                    left[pending[k]] = words[k] > 0
                pending = pending[[k for k in cut if words[k] > 0]]
            columns = part.columns
            if changed:
                values = texts.to_pylist()
                for i, text in changed.items():
                    values[i] = text
                columns[place] = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(left))

    return docs.mapInArrow(run, docs.schema)
