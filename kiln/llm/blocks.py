"""Blocks of documents with dictionaries of their words, for work on the words of a whole corpus.

A block keeps the words of its documents as positions in a list of its distinct
words.  Only those lists are shuffled: they are dealt to word groups by hash, so
equal words of all blocks meet in one group.  A very common word costs one
entry a block, however often it occurs.

``answer_words`` sends every word to its group and the group's answer back to
the block, where the documents are put together again.  A block is named by its
place and content, so a task that runs again gives the same names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import slices, text_bytes, word_codes

BLOCK_BYTES = 14 << 20
SPLIT_BYTES = 2 << 20

#: Words of texts end to end, the bounds of each text's words, and a number for each text.
Split = tuple[pa.Array, np.ndarray, np.ndarray]


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers under 2**32, byte by byte of equal weight."""
    return zstandard.ZstdCompressor(3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_words(words: pa.Array) -> dict[str, bytes]:
    """Columns ``sizes`` and ``words`` for a list of words."""
    data, offsets = text_bytes(words)
    return {"sizes": pack(np.diff(offsets)), "words": zstandard.ZstdCompressor(3).compress(data.tobytes())}


def unpack_words(row: dict) -> list[bytes]:
    """The words that ``pack_words`` stored."""
    data, ends = zstandard.ZstdDecompressor().decompress(row["words"]), np.cumsum(unpack(row["sizes"]), dtype=np.int64)
    ends = ends.tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def group_count(docs: DataFrame) -> int:
    """How many word groups to use: some for each shuffle partition, so that they grow with the cluster."""
    return 4 * max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def word_groups(words: pa.Array, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal distinct words to groups by a hash of their bytes: each group with the places of its words."""
    if not len(words):
        return
    data, offsets = text_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    place = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.uint64)
    mixed = (data + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xBF58476D1CE4E5B9))
    mixed ^= mixed >> np.uint64(31)
    hashed = np.add.reduceat(mixed, starts) * np.uint64(0x94D049BB133111EB)
    group = ((hashed >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        yield part, order[bounds[part] : bounds[part + 1]]


def _rows(place: str, parts: list[tuple], groups: int) -> Iterator[dict]:
    """One row for each group of a block's words, and one with its documents."""
    bounds = np.cumsum([0, *(len(part[4]) for part in parts)])
    merged, words = word_codes(pa.concat_arrays([part[4] for part in parts]))
    codes = np.concatenate([merged[bounds[k] : bounds[k + 1]][part[3]] for k, part in enumerate(parts)])
    # Common words first: small numbers compress well.
    common = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[common] = np.arange(len(words))
    words = words.take(pa.array(common))
    documents = {
        "ids": [i for part in parts for i in part[0]],
        "counts": pack(np.concatenate([part[1] for part in parts])),
        "numbers": np.concatenate([part[2] for part in parts]).tolist(),
        "codes": pack(rank[codes]),
        "sizes": pack(np.array([len(words)])),
    }
    digest = hashlib.sha256(repr(documents["ids"]).encode() + documents["codes"] + documents["counts"])
    digest.update(pack_words(words)["words"])
    name = f"{place}-{digest.hexdigest()}"
    yield {"block": name, "part": -1 - int(digest.hexdigest()[:4], 16), **documents}
    for part, chosen in word_groups(words, groups):
        codes = pack(np.diff(chosen, prepend=0))
        yield {"block": name, "part": part, "codes": codes, **pack_words(words.take(pa.array(chosen)))}


def split_into_blocks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    prepare: Callable[[], Callable[[pa.Array], Split]],
    groups: int,
) -> DataFrame:
    """Rows for documents (``part`` below 0) and for words, both with the name of their ``block``.

    ``prepare`` runs once a task and returns the function that splits texts.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = block_schema(id_arrow_type(docs, id_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, size, number = prepare(), [], 0, 0

        def block() -> Iterator[pa.RecordBatch]:
            place = f"{TaskContext.get().partitionId()}-{number}"
            return (pa.RecordBatch.from_pylist([row], schema=schema) for row in _rows(place, held, groups))

        for part in slices(batches, "text", SPLIT_BYTES):
            texts = part.column("text")
            words, rows, numbers = split(texts)
            codes, distinct = word_codes(words)
            held.append((part.column("id").to_pylist(), np.diff(rows), numbers, codes.astype(np.int32), distinct))
            size += texts.nbytes
            if size >= BLOCK_BYTES:
                yield from block()
                held, size, number = [], 0, number + 1
        if held:
            yield from block()

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, block_types(id_type))


def id_arrow_type(docs: DataFrame, id_column: str) -> pa.DataType:
    """The Arrow type of a column."""
    return docs.select(id_column).limit(0).toArrow().schema.field(0).type


def block_schema(id_type: pa.DataType) -> pa.Schema:
    """Arrow schema of the rows of blocks."""
    binary = [(name, pa.binary()) for name in ("codes", "sizes", "words")]
    listed = [("ids", pa.list_(id_type)), ("counts", pa.binary()), ("numbers", pa.list_(pa.float64()))]
    return pa.schema([("block", pa.string()), ("part", pa.int32()), *listed, *binary])


def block_types(id_type: str) -> str:
    """Spark types of the rows of blocks."""
    listed = f"block string, part int, ids array<{id_type}>, counts binary, numbers array<double>"
    return f"{listed}, codes binary, sizes binary, words binary"


#: For each word of a row: how many values it has, and all values end to end.
Answer = Callable[[dict], tuple[np.ndarray, np.ndarray] | None]


def answer_words(
    rows: DataFrame,
    id_type: str,
    arrow_id: pa.DataType,
    prepare: Callable[[], Answer],
    finish: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
    types: str,
) -> DataFrame:
    """Answer the words of all blocks, then call ``finish`` for each block's documents.

    ``prepare`` runs once a task.  The function it returns gets the rows of a
    word group one after the other, those without a block first; it answers
    rows of blocks and gives None for others.  ``finish`` gets the documents'
    row, and by word code the number of values and their start among all values.
    """
    schema = block_schema(arrow_id)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = prepare()
        for batch in batches:
            documents = pc.less(batch.column("part"), 0)
            if pc.any(documents).as_py():
                yield batch.filter(documents)
            found = []
            for row in batch.filter(pc.invert(documents)).to_pylist():
                values = answer(row)
                if values is not None:
                    kept = {name: row[name] for name in ("block", "part", "codes")}
                    found.append(kept | {"sizes": pack(values[0]), "words": pack(values[1])})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["block"] != block:
                    block, answers = row["block"], []
                if row["part"] >= 0:
                    answers.append((np.cumsum(unpack(row["codes"])), unpack(row["sizes"]), unpack(row["words"])))
                    continue
                words = int(unpack(row["sizes"])[0])
                if sum(len(codes) for codes, _, _ in answers) != words:
                    raise RuntimeError("a block came back in parts: its input changed while it was read")
                sizes, starts, at = np.zeros(words, np.int64), np.zeros(words, np.int64), 0
                for codes, counts, values in answers:
                    sizes[codes] = counts
                    starts[codes] = at + np.cumsum(counts, dtype=np.int64) - counts
                    at += len(values)
                values = np.concatenate([a[2] for a in answers]) if answers else np.empty(0, np.uint32)
                yield from finish(row, sizes, starts, values)

    asked = rows.repartition("part").sortWithinPartitions("part", F.col("block").isNotNull()).mapInArrow(ask, block_types(id_type))
    # The answers of a block come before its documents; equal blocks come one after the other.
    back = asked.repartition("block").sortWithinPartitions("block", F.desc("part"))
    return back.mapInArrow(gather, types)
