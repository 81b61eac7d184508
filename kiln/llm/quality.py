"""Line-first cleaning: judge lines, remove the bad ones, then judge what is left.

Web text is rarely all good or all bad.  Each line is tested on its own:

* punctuation: it ends no sentence anywhere, or it shouts (marks after most words);
* navigation: it is mostly separators and symbols, like a menu or a table row;
* boilerplate: it is a short line with a licence, copyright, cookie or log-in notice.

Lines that fail are removed.  A document is rejected when it loses more than
``max_lost_percent`` of its words, or when it fails the whole-text checks: too few
words, or too many words inside repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import NOT_SPACE, binary_array, row_sums, runs, slices, split_words, text_bytes, word_codes

SYMBOLS = b"#*$%&|<>"
#: Characters that close a sentence, in the scripts of the world.
SENTENCE_ENDS = '.!?"…”»。！？।॥؟۔։።'

#: Notices that sites add to every page, in any case.
BOILERPLATE = (
    r"(?i)all rights reserved|licen[sc]ed under|under the .{0,40}licen[sc]e|copyright|\(c\) (19|20)\d\d|©"
    r"|(accept|use|uses) cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|(log|sign) ?in|sign up|subscribe|newsletter|enable javascript|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the line and document checks; percentages are of words."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    max_shouted_percent: int = 30
    max_symbol_percent: int = 15
    boilerplate_words: int = 30
    max_lost_percent: int = 30


def _table(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(characters)] = True
    return marked


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the SplitMix64 finalizer)."""
    x = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(codes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Per text, how many words lie in a run of ``window`` words that occurs there more than once."""
    counts = np.diff(rows)
    usable = np.maximum(counts - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), usable)
    if not len(text):
        return np.zeros(len(counts), np.int64)
    before = np.zeros(len(counts), np.int64)
    np.cumsum(usable[:-1], out=before[1:])
    start = np.arange(len(text)) + np.repeat(rows[:-1] - before, usable)

    spread = _mixed(codes)
    hashed = _mixed(text)
    for k in range(window):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + spread[start + k]
    order = np.argsort(hashed)
    same = hashed[order[1:]] == hashed[order[:-1]]
    found = np.zeros(len(text), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True

    # Hashes only pick the candidates: the windows themselves decide.
    picked = np.flatnonzero(found)
    whole = np.column_stack([text[picked], *(codes[start[picked] + k] for k in range(window))])
    at = np.lexsort(whole.T[::-1])
    equal = (whole[at[1:]] == whole[at[:-1]]).all(axis=1)
    repeated = np.zeros(len(picked), bool)
    repeated[at[1:][equal]] = True
    repeated[at[:-1][equal]] = True

    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start[picked[repeated]], 1)
    np.add.at(change, start[picked[repeated]] + window, -1)
    return row_sums(np.cumsum(change[:-1]) > 0, rows)


def last_characters(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of the character before each end, as one number."""
    at = ends - 1
    number, inside = data[at].astype(np.int64), (data[at] & 0xC0) == 0x80
    for shift in (8, 16, 24):
        at = at - inside
        number |= np.where(inside, data[at].astype(np.int64) << shift, 0)
        inside &= (data[at] & 0xC0) == 0x80
    return number


def judge_texts(texts: pa.Array, rules: QualityRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Measures per text; for each line that is not empty whether it stays; and the lines' bounds per text."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets, NOT_SPACE)
    codes, _ = word_codes(words.values)
    n_words = np.diff(words.rows)

    inside = data != ord("\n")
    starts, ends = runs(inside, offsets)
    lines = binary_array(data[inside], ends - starts)
    line_rows = np.searchsorted(starts, offsets)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    line_words = last - first

    line_codes, _ = word_codes(lines)
    text_of_line = np.repeat(np.arange(len(n_words)), np.diff(line_rows))
    filled = line_words > 0
    distinct = np.unique(text_of_line[filled] * (len(lines) + 1) + line_codes[filled]) // (len(lines) + 1)
    n_dup_lines = row_sums(filled, line_rows) - np.bincount(distinct, minlength=len(n_words))

    symbols = np.flatnonzero(_table(SYMBOLS)[data])
    final = data[words.ends - 1]
    closes = np.isin(last_characters(data, words.ends), [int.from_bytes(c.encode()) for c in SENTENCE_ENDS])
    shouts = (final == ord("!")) & (data[np.maximum(words.ends - 2, 0)] == ord("!"))
    marked = np.zeros(len(codes), bool)
    holder = np.searchsorted(words.starts, symbols, side="right") - 1
    marked[holder[holder >= 0]] = True
    bounds = np.append(first, last[-1:]) if len(first) else np.zeros(1, np.int64)
    fails = row_sums(closes, bounds) == 0
    fails |= 100 * row_sums(shouts, bounds) > rules.max_shouted_percent * line_words
    fails |= 100 * row_sums(marked, bounds) > rules.max_symbol_percent * line_words
    short = np.flatnonzero(filled & (line_words <= rules.boilerplate_words))
    notice = pc.match_substring_regex(lines.take(pa.array(short)).cast(pa.large_string()), BOILERPLATE)
    fails[short] |= notice.to_numpy(zero_copy_only=False)
    stays = ~fails | ~filled

    n_repeat_words = repeated_words(codes, words.rows, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeated_percent * n_words)
    lost = row_sums(np.where(stays, 0, line_words), line_rows)
    measures = {
        "n_words": n_words,
        "word_chars": row_sums(((data & 0xC0) != 0x80) & NOT_SPACE[data], offsets),
        "n_symbols": np.diff(np.searchsorted(symbols, offsets)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "n_lost_words": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost <= rules.max_lost_percent * n_words),
    }
    return measures, stays, line_rows


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, "
    "base_failed boolean, kept boolean"
)


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """``(id, measures...)`` for every row: what the rules counted, and whether the document is ``kept``.

    Words are separated by ASCII white space.  A null or empty text has no
    words and is rejected.  Rows that share an id are judged one by one.
    """
    ids = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            measures, _, _ = judge_texts(part.column("text"), rules)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), **measures})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {ids}, {MEASURES}")


def _without(text: str, stays: np.ndarray) -> str:
    """``text`` without the lines that do not stay; ``stays`` has one flag per non-empty line."""
    flags = iter(stays.tolist())
    return "\n".join(line for line in text.split("\n") if not line or next(flags))


def clean_documents(docs: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` without rejected documents, and without the failed lines of those that stay.

    All columns stay as they are but ``text_column``.  A document without
    failed lines keeps its text to the byte.
    """
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            measures, stays, rows = judge_texts(part.column(place), rules)
            texts = part.column(place).to_pylist()
            for i in np.flatnonzero(measures["kept"] & (row_sums(~stays, rows) > 0)).tolist():
                texts[i] = _without(texts[i], stays[rows[i] : rows[i + 1]])
            columns = part.columns
            columns[place] = pa.array(texts, part.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(measures["kept"]))

    return docs.mapInArrow(run, docs.schema)
