import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import spelling


def one_edit(a, b):
    """Whether deleting or replacing one character of the longer word makes the words equal."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, shortest=6, least=5, ratio=5):
    found = (re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    times = {word: n for word, n in Counter(w for w in found if len(w) >= shortest).items() if n >= least}
    near = {word: [] for word in times}
    for a, b in itertools.combinations(times, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-times[other], other), default=None)
        form[word] = best if best and times[best] >= ratio * times[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), times.get(form[w])) for w, n in times.items())


def made_up_texts():
    """Words of few letters, so that many are near; some far more frequent than others; one family shares its first half."""
    chance = random.Random(9)
    words = ["".join(chance.choices("abÉ", k=chance.randint(4, 8))) for _ in range(250)]
    words += ["shared" + "".join(chance.choices("abcdef", k=chance.randint(3, 6))) for _ in range(250)]
    words += ["abcdefg", "abcdefgh", "Xabcdefgh", "Xabcdefghh"]
    counts = [int(5 ** (6 * chance.random() ** 3)) + 2 for _ in words]
    texts = [(word + chance.choice([" ", "-", "1", "\n", "中", "Ā"])) * n for word, n in zip(words, counts)]
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_words", [4096, 20])
def test_variants_equal_all_pairs(spark, odd_docs, odd_rows, block_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    found = spelling.group_variants(docs, block_words=block_words)
    wanted = expected([*texts, *(text for _, text in odd_rows)])
    assert sum(row[1] is not None for row in wanted) > 20
    assert any(row[2] not in (row[0], row[1]) for row in wanted)
    assert sorted(map(tuple, found.collect())) == wanted


def test_tiles_find_single_edits():
    words = ["abcdef", "abcdeff", "bcdef", "abXdef", "abcde", "fedcba", "a" * 9, "a" * 10, "a" * 11]
    block, lengths = pa.array(words), np.array([len(word) for word in words])
    near, _ = spelling.near_words(block, lengths, block, lengths)
    assert near.tolist() == [[a != b and one_edit(a, b) for b in words] for a in words]


def test_no_documents(no_docs):
    assert spelling.group_variants(no_docs).count() == 0
