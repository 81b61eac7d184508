"""Exact token counts at every prefix of a text, for BPE vocabularies with word ends.

A word's tokens are found by dynamic programming over its prefixes.  The last
token of a prefix is the one vocabulary entry that ends there and stays apart
from the last token of what precedes it, so each prefix needs one look back
and stores one count.  With the counts of the words before, that answers how
many tokens a text has, whether it fits a budget, and where to cut it,
without encoding anything again.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import binary_array, row_sums, slices, text_bytes, word_codes
from kiln.llm.blocks import pack, unpack
from kiln.llm.pretokens import NUMBER, SPACE, character_classes, contraction_lengths, pack_classes, unpack_classes

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000

NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes, apart for those within a word and those that end one.

    ``parts`` has the two tokens that merge into each token, ``formed`` the
    rank of that merge (-1 for single bytes), ``merges`` the rank for each pair.
    """

    inner: dict[bytes, int]
    final: dict[bytes, int]
    parts: dict[int, tuple[int, int]]
    formed: dict[int, int]
    merges: dict[tuple[int, int], int]
    special: tuple[str, ...]
    longest: int

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives back these two tokens.

        Undoes the merges on both sides of the boundary, latest first.  They
        would have joined if at any point the pair could merge before either
        side grew; of equal merges, the left one comes first.
        """
        limit = NEVER
        while self.merges.get((left, right), NEVER) >= limit:
            if self.formed[left] > self.formed[right]:
                limit, left = self.formed[left], self.parts[left][1]
            elif self.formed[right] >= 0:
                limit, right = self.formed[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def last_token(self, word: bytes, end: int, before: list[int], table: dict[bytes, int]) -> tuple[int, int]:
        """The last token of ``word[:end]``, from ``table``, and where it starts."""
        for start in range(max(0, end - self.longest), end):
            token = table.get(word[start:end])
            if token is not None and (not start or self.stay_apart(before[start], token)):
                return token, start
        raise ValueError(f"the vocabulary lacks a byte of {word!r}")

    def word_counts(self, words: list[bytes]) -> Iterator[int]:
        """Tokens of each word.  In sorted order, what a word shares with the one before is not worked out again."""
        last, counts, before = [-1], [0], b""
        for word in words:
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word)):
                token, start = self.last_token(word, end, last, self.inner)
                last.append(token)
                counts.append(counts[start] + 1)
            yield counts[self.last_token(word, len(word), last, self.final)[1]] + 1
            before = word

    def prefix_counts(self, word: bytes) -> list[int]:
        """Tokens of each prefix of ``word`` (from one byte on) as a whole word."""
        last, counts, closed = [-1], [0], []
        for end in range(1, len(word) + 1):
            closed.append(counts[self.last_token(word, end, last, self.final)[1]] + 1)
            if end < len(word):
                token, start = self.last_token(word, end, last, self.inner)
                last.append(token)
                counts.append(counts[start] + 1)
        return closed


def _merged(pieces: list[int], merges: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """Apply merges to ``pieces``, the lowest rank first and the leftmost of equal ones."""
    while len(pieces) > 1:
        ranks = [merges.get(pair, NEVER) for pair in itertools.pairwise(pieces)]
        rank = min(ranks)
        if rank == NEVER:
            break
        at = ranks.index(rank)
        pieces = [*pieces[:at], made[rank], *pieces[at + 2 :]]
    return pieces


def read_vocabulary(path: str) -> Vocabulary:
    """Read the BPE model of a tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, symbols = stored["model"], byte_symbols()
    ids, suffix = model["vocab"], model["end_of_word_suffix"]
    parts, formed, merges, made = {}, dict.fromkeys(ids.values(), -1), {}, []
    for rank, (left, right) in enumerate(model["merges"]):
        pair, whole = (ids[left], ids[right]), ids[left + right]
        parts[whole], formed[whole], merges[pair] = pair, rank, rank
        made.append(whole)
    inner, final = {}, {}
    for text, token in ids.items():
        ends = text.endswith(suffix)
        text = text.removesuffix(suffix) if ends else text
        letters = [ids[c] for c in text[:-1]] + [ids[text[-1] + suffix * ends]]
        # A token that its own text does not encode to never comes out of an encoding.
        if _merged(letters, merges, made) == [token]:
            (final if ends else inner)[bytes(symbols[c] for c in text)] = token
    special = tuple(token["content"] for token in stored["added_tokens"])
    return Vocabulary(inner, final, parts, formed, merges, special, max(map(len, [*inner, *final])))


def normalized(text: str) -> str:
    """Composed characters in lower case, each lowered by itself (no final form of sigma)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
    return text.lower()


def split_pieces(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of letters, single digits and runs of other signs; white space goes.

    Returns the pieces, the bounds of each text's pieces, and the character
    where each piece starts.  An apostrophe takes a common English ending with it.
    """
    data, offsets = text_bytes(texts)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds = classes[characters]
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    edge = np.zeros(len(characters) + 1, bool)
    edge[np.searchsorted(leads, offsets)] = True

    starts = edge[:-1] | (kinds == NUMBER)
    starts[1:] |= kinds[1:] != kinds[:-1]
    quotes, length = contraction_lengths(characters, np.flatnonzero((characters == ord("'")) & starts), edge)
    after = quotes + length + 1
    starts[quotes + 1] = False
    starts[after[after < len(characters)]] = True

    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(characters))
    word = kinds[first] != SPACE
    first, last = first[word], last[word]
    ends = np.append(leads, len(data))
    begin, lengths = ends[first], ends[last] - ends[first]
    inside = np.repeat(kinds != SPACE, np.diff(ends)) if len(characters) else np.empty(0, bool)
    return binary_array(data[inside], lengths), np.searchsorted(begin, offsets), first


def _texts(column: pa.Array, special: tuple[str, ...]) -> tuple[list[str], dict[int, np.ndarray]]:
    """Normalized texts with a space for each special token that they spell out, and where those of each text are."""
    texts, spelled = column.to_pylist(), {}
    marks = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    for i, text in enumerate(texts):
        parts = [normalized(part) for part in marks.split(text or "")] if "<|" in (text or "") else [normalized(text or "")]
        if len(parts) > 1:
            spelled[i] = np.cumsum([len(part) + 1 for part in parts[:-1]]) - 1
        texts[i] = " ".join(parts)
    return texts, spelled


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    budget: int = 2048,
    keep_words: bool = False,
) -> DataFrame:
    """``(id, n_bytes, n_tokens, fitting_chars)`` for every row.

    ``fitting_chars`` is the length of the longest prefix of the normalized
    text with ``budget`` tokens or fewer.  A special token that a text spells
    out counts as one token and as one space.  Null texts are empty.

    With ``keep_words`` a column ``words`` holds the start and the tokens of every
    word, from which ``fitting_words`` answers any budget without the text.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    classes = pack_classes(character_classes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = unpack_classes(classes)
        known: dict[bytes, int] = {}
        for part in slices(batches, "text"):
            texts, spelled = _texts(part.column("text"), vocabulary.special)
            pieces, rows, first = split_pieces(pa.array(texts, pa.large_string()), table)
            codes, words = word_codes(pieces)
            known = known if len(known) < REMEMBERED else {}
            listed = words.to_pylist()
            fresh = sorted(word for word in listed if word not in known)
            known.update(zip(fresh, vocabulary.word_counts(fresh), strict=True))
            counts = np.fromiter(map(known.__getitem__, listed), np.int64, len(listed))
            per_piece = counts[codes]
            total = row_sums(per_piece, rows)
            for i, places in spelled.items():
                total[i] += len(places)
            length = np.array([len(text) for text in texts], np.int64)
            before, fitting, kept = np.append(0, np.cumsum(length)), length.copy(), []
            for i in range(len(texts)) if keep_words else np.flatnonzero(total > budget).tolist():
                span = slice(rows[i], rows[i + 1])
                places = spelled.get(i, np.empty(0, np.int64))
                starts, order = np.append(first[span] - before[i], places), None
                if len(places):
                    order = np.argsort(starts)
                    starts = starts[order]
                tokens = np.append(per_piece[span], np.ones(len(places), np.int64))
                tokens = tokens if order is None else tokens[order]
                if total[i] > budget:
                    at = int(np.searchsorted(np.cumsum(tokens), budget, side="right"))
                    own = at if order is None else int(order[at])
                    word = pieces[rows[i] + own].as_py() if own < rows[i + 1] - rows[i] else b""
                    fitting[i] = starts[at] + _fitting(vocabulary, word, budget - int(tokens[:at].sum()))
                if keep_words:
                    kept.append(pack(np.concatenate([np.diff(starts, prepend=0, append=length[i]), tokens])))
            size = np.diff(text_bytes(part.column("text"))[1])
            columns = {"id": part.column("id"), "n_bytes": size, "n_tokens": total, "fitting_chars": fitting}
            yield pa.RecordBatch.from_pydict(columns | ({"words": pa.array(kept, pa.binary())} if keep_words else {}))

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    types = f"id {ids}, n_bytes long, n_tokens long, fitting_chars long"
    return source.mapInArrow(run, types + ", words binary" * keep_words)


def _fitting(vocabulary: Vocabulary, word: bytes, budget: int) -> int:
    """Characters of the longest prefix of ``word`` with ``budget`` tokens or fewer."""
    fits = [end for end, count in enumerate(vocabulary.prefix_counts(word), 1) if count <= budget]
    ends = [end for end in fits if end == len(word) or word[end] & 0xC0 != 0x80]
    return len(word[: ends[-1]].decode()) if ends else 0


def fitting_words(counted: DataFrame, budget: int) -> DataFrame:
    """``counted`` with ``word_chars``: where the first word starts that exceeds ``budget`` tokens, or the text's length.

    Reads the column ``words`` that ``count_tokens`` keeps, so a new budget needs no text.
    """

    def cut(words: pd.Series) -> pd.Series:
        ends = []
        for packed in words:
            numbers = unpack(packed).astype(np.int64)
            starts, tokens = np.cumsum(numbers[: len(numbers) // 2 + 1]), numbers[len(numbers) // 2 + 1 :]
            ends.append(int(starts[np.searchsorted(np.cumsum(tokens), budget, side="right")]))
        return pd.Series(ends, dtype="int64")

    return counted.withColumn("word_chars", F.pandas_udf(cut, "long")("words"))
