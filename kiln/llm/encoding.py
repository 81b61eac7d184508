"""Byte-level BPE encoding in which each distinct word of the corpus is encoded once.

1. Texts are split into pieces.  A block of documents keeps its pieces as
   positions in the block's own list of distinct words.
2. The distinct words of all blocks are dealt out by hash.  Equal words meet in
   one group and are encoded there once, then their token ids go back to the
   blocks that asked.
3. Each block puts the ids in the places of its words.

Only distinct words and compact positions are shuffled, never a row per word.
Tokens are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from kiln.llm.blocks import answer_words, group_count, id_arrow_type, split_into_blocks, unpack, unpack_words
from kiln.llm.pretokens import PATTERN, character_classes, pack_classes, split_pretokens, unpack_classes

#: Words whose tokens are put together at a time.
OUTPUT_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    word_groups: int | None = None,
) -> DataFrame:
    """``(id, tokens)`` for every row, by the split rule ``PATTERN`` and without special tokens.

    Null and empty texts have no tokens.  Ids may repeat or be null: every row
    is encoded.  ``word_groups`` (by default four for each shuffle partition)
    is how many groups the distinct words are dealt to; one group's words are
    in a task's memory at a time.
    """
    id_type, arrow_id = docs.schema[id_column].dataType.simpleString(), id_arrow_type(docs, id_column)
    classes = pack_classes(character_classes())

    def splitter():
        table = unpack_classes(classes)
        return lambda texts: (*split_pretokens(texts, table), np.empty(0))

    def encoder():
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        group, known = None, {}

        def answer(row: dict) -> tuple[np.ndarray, np.ndarray]:
            nonlocal group, known
            if row["part"] != group:
                group, known = row["part"], {}
            counts, tokens = [], []
            for word in unpack_words(row):
                found = known.get(word)
                if found is None:
                    found = known[word] = encoding.encode_ordinary(word.decode())
                counts.append(len(found))
                tokens += found
            return np.array(counts), np.array(tokens)

        return answer

    schema = pa.schema([("id", arrow_id), ("tokens", pa.binary())])

    def fill(row: dict, sizes: np.ndarray, starts: np.ndarray, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes, ids = unpack(row["codes"]), row["ids"]
        bounds = np.append(0, np.cumsum(unpack(row["counts"]), dtype=np.int64))
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + OUTPUT_WORDS, side="right")) - 1)
            part = codes[bounds[first] : bounds[last]]
            ends = np.append(0, np.cumsum(sizes[part]))
            data = tokens[np.arange(ends[-1]) + np.repeat(starts[part] - ends[:-1], sizes[part])].astype("<u4").tobytes()
            cuts = (4 * ends[bounds[first : last + 1] - bounds[first]]).tolist()
            texts = pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids[first:last], arrow_id), texts], schema=schema)
            first = last

    rows = split_into_blocks(docs, id_column, text_column, splitter, word_groups or group_count(docs))
    return answer_words(rows, id_type, arrow_id, encoder, fill, f"id {id_type}, tokens binary")


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int], token_column: str = "tokens") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of each row's tokens, by joining every token to its bytes.

    The table of tokens is as large as the vocabulary, so each task holds it.
    Null tokens decode to no bytes; an id outside the vocabulary is an error.
    """
    place = tokens.columns.index(token_column)
    kept = [name for name in tokens.columns if name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in ranks.items()}.__getitem__
        for batch in batches:
            packed = batch.column(place).to_pylist()
            texts = [b"".join(map(pieces, np.frombuffer(row or b"", "<u4").tolist())) for row in packed]
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [*kept, "decoded"])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in tokens.schema if field.name in kept]
    return tokens.mapInArrow(run, ", ".join([*types, "decoded binary"]))
