"""A compressed full-text index (FM-index) over the words of a shard of documents.

The index holds the Burrows-Wheeler transform of the word sequence in a wavelet
matrix.  ``find`` searches many phrases at once, from their last word to their
first, and locates every occurrence through sampled suffix positions.

Only phrases made of words from a known vocabulary are ever searched, so any
other word, like the end of a document, is a break that no phrase can cross.
Breaks are distinct from each other; stretches between them that are shorter
than the shortest phrase cannot hold one and are left out.
"""

from __future__ import annotations

import numpy as np

from kiln.llm.arrays import runs


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; ``text`` ends with a break (0).

    Doubles the number of words compared in each pass and only sorts what is
    still tied.  A comparison ends at a break, where the earlier one is less.
    """
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    width = 62 // bits
    key, whole = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(width):
        word = np.zeros(n, np.int64)
        word[: max(n - k, 0)] = text[k:]
        whole &= word > 0
        key = (key << bits) | np.where(whole, word, 0)
    order = np.argsort(key, kind="stable")
    first = ~whole[order]
    first[0] = True
    first[1:] |= key[order[1:]] != key[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        members = order[tied]
        pair = rank[members] * (n + 1) + rank[members + width]
        members, pair = members[by := np.argsort(pair, kind="stable")], pair[by]
        order[tied] = members
        first[tied] = np.append(True, pair[1:] != pair[:-1])
        rank[members] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        width *= 2


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, one bit of the symbol at a time."""

    def __init__(self, sequence: np.ndarray, symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, symbols.bit_length()))):
            ones = (sequence >> bit) & 1
            before = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(sequence) - int(before[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])
        self.start = np.zeros(symbols + 1, np.int64)
        change = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
        self.start[sequence[change]] = change

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``; for symbols that occur at all."""
        for bit, before, zeros in self.levels:
            ones = before[place]
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones, place - ones)
        return place - self.start[symbol]

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The symbol at ``place``."""
        found = np.zeros(len(place), np.int64)
        for bit, before, zeros in self.levels:
            ones = before[place]
            one = before[place + 1] > ones
            found |= one.astype(np.int64) << bit
            place = np.where(one, zeros + ones, place - ones)
        return found


class PassageIndex:
    """Index of the word sequence ``codes``: 0 for a break, 1 to ``symbols`` for vocabulary words.

    ``rows`` are the bounds of the documents in ``codes``; ``shortest`` is the
    length of the shortest phrase that will be searched.
    """

    def __init__(self, codes: np.ndarray, rows: np.ndarray, symbols: int, shortest: int = 1, sample: int = 32) -> None:
        starts, ends = runs(codes > 0, rows)
        long = ends - starts >= shortest
        starts, ends = starts[long], ends[long]
        spans = ends - starts + 1
        self.empty = not len(spans)
        if self.empty:
            return
        closing = np.cumsum(spans) - 1
        self.origin = np.arange(closing[-1] + 1) + np.repeat(ends - closing, spans)
        text = np.zeros(len(self.origin), np.int64)
        inner = np.ones(len(text), bool)
        inner[closing] = False
        text[inner] = codes[self.origin[inner]]

        order = suffix_order(text)
        last = text[order - 1]
        self.less = np.zeros(symbols + 2, np.int64)
        np.cumsum(np.bincount(text, minlength=symbols + 1), out=self.less[1:])
        self.ranks = WaveletMatrix(last, symbols)
        self.sampled = (last == 0) | (order % sample == 0)
        self.places = order[self.sampled]
        self.nth = np.cumsum(self.sampled) - 1

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's number, and the place in ``codes`` where it starts.

        ``phrases`` holds one phrase a row, its last word in the last column.
        """
        if self.empty or not len(phrases):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.less[-1])
        for back in range(1, int(lengths.max()) + 1):
            going = live[lengths[live] >= back]
            word = phrases[going, -back]
            there = self.less[word + 1] > self.less[word]
            high[going[~there]] = low[going[~there]] = 0
            going, word = going[there], word[there]
            low[going] = self.less[word] + self.ranks.rank(word, low[going])
            high[going] = self.less[word] + self.ranks.rank(word, high[going])
            live = live[low[live] < high[live]]
        counts = high[live] - low[live]
        phrase = np.repeat(live, counts)
        row = np.arange(len(phrase)) + np.repeat(low[live] - (np.cumsum(counts) - counts), counts)
        return phrase, self.origin[self._locate(row)]

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Places of suffixes: step back word by word to the next sampled one."""
        place = np.zeros(len(row), np.int64)
        walking, steps = np.arange(len(row)), 0
        while len(walking):
            here = row[walking]
            known = self.sampled[here]
            place[walking[known]] = self.places[self.nth[here[known]]] + steps
            walking, here = walking[~known], here[~known]
            word = self.ranks.symbol(here)
            row[walking] = self.less[word] + self.ranks.rank(word, here)
            steps += 1
        return place
