import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import collocations, jobs


def expected(rows, least, longest=5, top=2000):
    """Count every phrase of every piece, then follow the definition phrase by phrase."""
    times, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                times.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in times.items() if a >= least}
    covered = {(key[0], *part) for key, a in frequent.items() for part in (key[1:-1], key[2:]) if len(part) > 1 and frequent[key[0], *part] == a}
    found = {}
    for key, a in frequent.items():
        if len(key) == 2 or key in covered:
            continue
        lang, *words = key
        cuts = []
        for k in range(1, len(words)):
            left, right = frequent[lang, *words[:k]], frequent[lang, *words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang in sorted(found)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found[lang])[:top], 1)
    ]


def rows_of(frame):
    return [tuple(row) for row in frame.orderBy("lang", "rank").collect()]


def test_pairs_are_numbered_by_frequency():
    chance = np.random.default_rng(1)
    left, right = (chance.random((2, 400_000)) ** 5 * 3_000).astype(np.int64) - 1
    ids, first, second, times = collocations.rank_pairs(left, right)
    wanted = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(first.tolist(), second.tolist()), times.tolist())) == {k: n for k, n in wanted.items() if min(k) >= 0}
    assert (np.diff(times) <= 0).all()
    known = ids >= 0
    assert (known == ((left >= 0) & (right >= 0))).all()
    assert (first[ids[known]] == left[known]).all() and (second[ids[known]] == right[known]).all()


@pytest.mark.parametrize("least", [3, 40])
def test_phrases_equal_a_plain_count(spark, odd_docs, odd_rows, least):
    chance = random.Random(4)
    words = ["new", "York", "city", "of", "the", "é", " ", "a\x1cb", "state", "Ünion"]
    rows = []
    for n in range(400):
        text = "".join(chance.choice(words) + chance.choice("          \t.,\n") for _ in range(chance.randint(0, 40)))
        rows.append((text + " New York City council of the state" * (n % 3), chance.choice(["en", "de", None, "und", ""])))
    rows += [(text, "en") for _, text in odd_rows]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert rows_of(collocations.mine_collocations(docs, least)) == expected(rows, least)
    assert rows_of(collocations.mine_collocations(docs, least, top=3)) == expected(rows, least, top=3)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 50)
    text = "one two three. " * 40 + "no end " * 30
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["en"]})
    chunks = [texts[0].as_py() for texts, _ in collocations._chunks([batch])]
    assert len(chunks) > 5
    assert b".".join(chunks).decode() == text


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, size int")
    assert collocations.mine_collocations(docs).count() == 0


def test_job_over_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()
    assert rows_of(jobs.rank_document_phrases(spark, folder)) == expected([tuple(row) for row in rows], 100)
