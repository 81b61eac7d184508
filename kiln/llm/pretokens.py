"""Split texts into the pieces that a byte-level BPE encodes one by one.

``PATTERN`` is the split rule that the rank files are made for.  A batch is
split at once: characters are looked up in a table of classes, and the rule
becomes a few tests on neighbouring classes.  The pieces tile the text, so they
are slices of its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from kiln.llm.arrays import text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)

#: Characters with the Unicode property White_Space, as first and last code points.
WHITE_SPACE = (
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)


def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    # Surrogates are no characters; skipping them keeps the positions simple.
    every = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    text = every.tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            table[every[found.start() : found.end()]] = kind
    for first, last in WHITE_SPACE:
        table[first : last + 1] = SPACE
    return table


def pack_classes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table as runs of equal classes, to send it to tasks."""
    first = np.flatnonzero(np.append(True, table[1:] != table[:-1]))
    return table[first], np.diff(np.append(first, len(table)))


def unpack_classes(packed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The table that ``pack_classes`` packed."""
    return np.repeat(*packed)


def contraction_lengths(characters: np.ndarray, quotes: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The apostrophes that take an ending with them, and the ending's length.

    Endings are s, t, m, d, re, ve and ll.  ``edge`` marks where texts start, and the end of the last.
    """
    padded = np.append(characters, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    length = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for pair in ("re", "ve", "ll"):
        length[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
    within = np.append(edge, [True, True])
    length[within[quotes + 1] | (length == 2) & within[quotes + 2]] = 0
    return quotes[length > 0], length[length > 0]


def split_pretokens(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and the bounds of each text's pieces."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(len(offsets), np.int64)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds = classes[characters]
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    edge = np.zeros(len(characters) + 1, bool)
    edge[np.searchsorted(leads, offsets)] = True
    opens, closes = edge[:-1], edge[1:]

    changes = opens.copy()
    changes[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    before_word = np.zeros(len(characters), bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    before_word &= ~closes
    joined = np.zeros(len(characters), bool)
    joined[1:] = before_word[:-1] & (characters[:-1] == ord(" "))
    starts = (changes & ~joined) | before_word

    quotes = np.flatnonzero((characters == ord("'")) & changes & ~joined)
    quotes, length = contraction_lengths(characters, quotes, edge)
    after = quotes + length + 1
    starts[quotes + 1] = False
    starts[after[after < len(characters)]] = True

    first = np.flatnonzero(starts)
    bounds = np.append(leads[first], len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(bounds[:-1], offsets)
