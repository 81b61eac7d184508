"""Files of token ids in which any token can be read without decoding the ones before it.

Ids are cut into bytes, lowest first.  The first level holds the lowest byte of
every id; the next level holds the second byte of only those ids that have
one, and so on.  A bitmap beside each level marks the ids that continue below, and a
directory holds the number of marks before every 512 ids.  To read id number i,
take byte i; if its mark is set, the number of marks before it is its place on
the next level.  Frequent tokens with small ids take one byte.

Texts are encoded in ascending order of their ids.  A file is a row of
segments, each with whole documents and a directory of them.  The table of
segments that ``write_token_files`` returns is the only way to a file, so what a
failed task leaves behind is never read.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.arrays import SLICE_BYTES, byte_strings, slices, word_codes
from kiln.llm.blocks import id_arrow_type
from kiln.llm.pretokens import character_classes, pack_classes, split_pretokens, unpack_classes
from kiln.llm.token_counts import byte_symbols
from kiln.session import cut_lineage

LEVELS = 4
#: Ids between two entries of a directory.
STEP = 512
SEGMENT_TOKENS = 1 << 22
FILE_BYTES = 1 << 30
OUTPUT_TOKENS = 1 << 20
#: Distinct pieces of text whose tokens a task remembers.
KNOWN_PIECES = 1 << 18
#: The character that stands for each byte in the vocabulary.
SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}


# Directly addressable codes


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids under 2**32 as levels of bytes, each with a bitmap of the ids that continue and its directory."""
    sizes, parts, rest = np.zeros(LEVELS, "<u8"), [], ids.astype(np.uint32)
    for level in range(LEVELS):
        sizes[level] = len(rest)
        parts.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> 8
        goes_on = rest > 0
        if not goes_on.any():
            break
        bits = np.zeros(-(-len(rest) // STEP) * STEP, bool)
        bits[: len(rest)] = goes_on
        before = np.cumsum(bits.reshape(-1, STEP).sum(axis=1)) - bits.reshape(-1, STEP).sum(axis=1)
        parts += [np.packbits(bits, bitorder="little").tobytes(), before.astype("<u4").tobytes()]
        rest = rest[goes_on]
    return sizes.tobytes() + b"".join(parts)


class PackedIds:
    """Ids that ``pack_ids`` packed, read through ``read(offset, size)`` piece by piece."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read = read
        self._sizes = np.frombuffer(read(0, 8 * LEVELS), "<u8").astype(np.int64).tolist()
        self._starts = [8 * LEVELS]
        for size, below in itertools.pairwise(self._sizes):
            blocks = -(-size // STEP) if below else 0
            self._starts.append(self._starts[-1] + size + blocks * (STEP // 8 + 4))

    def __len__(self) -> int:
        return self._sizes[0]

    def __getitem__(self, place: int) -> int:
        return int(self.between(place, place + 1)[0])

    def between(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids number ``start`` to ``end``, reading nothing but their own bytes and marks."""
        if not 0 <= start <= end <= self._sizes[level]:
            raise IndexError(f"{start} to {end} of {self._sizes[level]}")
        at = self._starts[level]
        ids = np.frombuffer(self._read(at + start, end - start), np.uint8).astype(np.uint32)
        if start == end or level + 1 == LEVELS or not self._sizes[level + 1]:
            return ids
        block, last = start // STEP, -(-end // STEP)
        bitmap = at + self._sizes[level]
        marks = np.frombuffer(self._read(bitmap + block * STEP // 8, (last - block) * STEP // 8), np.uint8)
        bits = np.unpackbits(marks, bitorder="little").view(bool)
        directory = bitmap + -(-self._sizes[level] // STEP) * STEP // 8
        before = int(np.frombuffer(self._read(directory + 4 * block, 4), "<u4")[0])
        before += int(bits[: start - block * STEP].sum())
        goes_on = bits[start - block * STEP : end - block * STEP]
        ids[goes_on] |= self.between(before, before + int(goes_on.sum()), level + 1) << 8
        return ids


# Encoding


def _segments(texts: pa.Array, special: dict[str, int], end: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut at special tokens, the id that closes each part, and the bounds of each text's parts."""
    texts = pc.fill_null(texts, "")
    holds = np.zeros(len(texts), bool)
    for token in special:
        holds |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    if not holds.any():
        return texts, np.full(len(texts), end), np.arange(len(texts) + 1)
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
    parts, closing, sizes = [], [], []
    for text in texts.to_pylist():
        found = cut.split(text)
        parts += found[::2]
        closing += [*(special[token] for token in found[1::2]), end]
        sizes.append(len(found[::2]))
    return pa.array(parts, pa.large_string()), np.array(closing), np.append(0, np.cumsum(sizes))


@lru_cache(1)
def _library(tokenizer: str) -> Tokenizer:
    """The tokenizer of a file's content, kept for the next task of the same process."""
    library = Tokenizer.from_str(tokenizer)
    # Every piece comes once, so remembering words would only cost time.
    library.model._resize_cache(0)
    return library


def text_encoder(tokenizer: str, classes: np.ndarray, end: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their token ids end to end, and the bounds of each text's ids.

    ``tokenizer`` is the content of a byte-level BPE's file.  Every text closes
    with the id ``end``.  Each distinct piece of text goes through the tokenizer once.
    """
    library, known = _library(tokenizer), {}
    model, special = library.model, {token.content: number for number, token in library.get_added_tokens_decoder().items()}
    # Token ids of all known pieces end to end, and where those of each piece end.
    flat, stops = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal flat, stops
        parts, closing, text_parts = _segments(texts, special, end)
        pieces, rows = split_pretokens(parts, classes)
        codes, distinct = word_codes(pieces)
        if len(known) > KNOWN_PIECES:
            known.clear()
            flat, stops = flat[:0], stops[:1]
        words = byte_strings(distinct)
        new = [word for word in words if word not in known]
        # The texts are split already, so pieces go straight to the model.
        ids = [[token.id for token in model.tokenize(word.decode("latin-1").translate(SYMBOLS))] for word in new]
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        flat = np.append(flat, np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
        stops = np.append(stops, stops[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))

        # Closing ids are pieces of one token, put in after the last piece of their part.
        closers, chosen = np.unique(closing, return_inverse=True)
        place = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        sizes = np.append(np.diff(stops)[place], np.ones(len(closers), np.int64))
        starts = np.append(stops[place], len(flat) + np.arange(len(closers)))
        codes = np.insert(codes, rows[1:], len(words) + chosen)
        own = sizes[codes]
        ends = np.append(0, np.cumsum(own))
        at = np.repeat(starts[codes] - ends[:-1], own)
        at += np.arange(len(at))
        return np.append(flat, closers.astype(np.uint32))[at], ends[(rows + np.arange(len(rows)))[text_parts]]

    return encode


# Writing and reading


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_tokens: int = SEGMENT_TOKENS,
) -> DataFrame:
    """Encode all texts and write their ids below ``folder`` in ascending order of ``id_column``.

    Returns a row for each segment: ``path, offset, bytes``, its first document
    (``first_id``), ``documents`` and ``tokens``, and ``start``, the number of tokens of
    all documents before it.  Null texts are empty; every text closes with
    ``end``.  Rows with a null id come first.  Rows that share an id are ordered
    by a hash of their texts, so one id's rows may spread over several tasks.
    A segment closes at ``segment_tokens``, after the documents then in hand.
    """
    id_type, arrow_id = docs.schema[id_column].dataType.simpleString(), id_arrow_type(docs, id_column)
    classes = pack_classes(character_classes())
    schema = pa.schema(
        [("path", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64()), ("part", pa.int32()), ("first_id", arrow_id),
         ("documents", pa.int64()), ("before", pa.int64()), ("tokens", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, unpack_classes(classes), end)
        store, root = fs.FileSystem.from_uri(folder)
        part, stream, name, at, before = TaskContext.get().partitionId(), None, "", 0, 0
        held, size = [], 0

        def segment() -> pa.RecordBatch:
            """Write what is held; open a file first where none is open."""
            nonlocal stream, name, at, before, held, size
            if stream is None:
                name, at = f"tokens-{part:06d}-{uuid.uuid4().hex}", 0
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{name}", compression=None)
            ids = pa.concat_arrays([one[0] for one in held])
            counts = np.concatenate([np.diff(one[2]) for one in held])
            packed = pack_ids(np.concatenate([one[1] for one in held]))
            documents = pa.RecordBatch.from_arrays([ids, pa.array(np.cumsum(counts))], ["id", "end"])
            listed = pa.BufferOutputStream()
            with pa.ipc.new_stream(listed, documents.schema) as writer:
                writer.write_batch(documents)
            listed = listed.getvalue().to_pybytes()
            data = len(packed).to_bytes(8, "little") + packed + listed
            stream.write(data)
            row = {"path": f"{folder.rstrip('/')}/{name}", "offset": at, "bytes": len(data), "part": part,
                   "first_id": ids[0].as_py(), "documents": len(ids), "before": before, "tokens": size}
            at, before, held, size = at + len(data), before + size, [], 0
            if at >= FILE_BYTES:
                stream.close()
                stream = None
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for piece in slices(batches, "text", min(SLICE_BYTES, segment_tokens)):
            tokens, bounds = encode(piece.column("text"))
            held.append((piece.column("id"), tokens, bounds))
            size += len(tokens)
            if size >= segment_tokens:
                yield segment()
        if held:
            yield segment()
        if stream is not None:
            stream.close()

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranged = source.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    types = f"path string, offset long, bytes long, part int, first_id {id_type}, documents long, before long, tokens long"
    written = cut_lineage(ranged.select("id", "text").mapInArrow(run, types))
    # One row for each task that wrote, so this window stays small.
    parts = written.groupBy("part").agg(F.sum("tokens").alias("own"))
    earlier = F.sum("own").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    columns = ["path", "offset", "bytes", "first_id", "documents", "tokens", (F.col("earlier") + F.col("before")).alias("start")]
    return written.join(starts, "part").select(columns)


def open_segment(file: pa.NativeFile, offset: int, size: int) -> tuple[PackedIds, pa.RecordBatch]:
    """The packed ids of a segment, not read yet, and its documents with the end of each one's ids."""

    def read(at: int, length: int) -> bytes:
        file.seek(offset + 8 + at)
        return file.read(length)

    packed = int.from_bytes(read(-8, 8), "little")
    documents = pa.ipc.open_stream(read(packed, size - 8 - packed)).read_next_batch()
    return PackedIds(read), documents


def read_token_files(segments: DataFrame) -> DataFrame:
    """``(id, start, tokens)`` for every document of the segments.

    ``start`` counts the tokens of all documents before it; ``tokens`` are its ids as
    little-endian unsigned 32-bit integers, with the closing one.
    """
    id_type, arrow_id = segments.schema["first_id"].dataType.simpleString(), id_arrow_type(segments, "first_id")
    schema = pa.schema([("id", arrow_id), ("start", pa.int64()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                packed, documents = open_segment(file, row["offset"], row["bytes"])
                ends = np.append(0, documents.column("end").to_numpy())
                first = 0
                while first < documents.num_rows:
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + OUTPUT_TOKENS, side="right")) - 1)
                    data = packed.between(int(ends[first]), int(ends[last])).astype("<u4").tobytes()
                    cuts = (4 * (ends[first : last + 1] - ends[first])).tolist()
                    tokens = pa.array([data[a:b] for a, b in itertools.pairwise(cuts)], pa.binary())
                    columns = [documents.column("id").slice(first, last - first), pa.array(row["start"] + ends[first:last]), tokens]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                    first = last

    cores = segments.sparkSession.sparkContext.defaultParallelism
    # An explicit number of partitions: adaptive execution would merge these few bytes into one task.
    dealt = segments.select("path", "offset", "bytes", "start").repartition(max(1, min(segments.count(), 8 * cores)))
    return dealt.mapInArrow(run, f"id {id_type}, start long, tokens binary")
