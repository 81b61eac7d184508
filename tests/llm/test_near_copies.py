import itertools
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kiln.llm import simhash


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Least member of each node's group, by following every link."""
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprints_follow_the_definition(odd_docs, odd_rows):
    found = simhash.fingerprint_documents(odd_docs).collect()
    assert sorted((str(r["id"]), r["simhash"] % 2**64) for r in found) == sorted(
        (str(i), fingerprint(text)) for i, text in odd_rows
    )


def test_long_texts_take_bounded_memory(monkeypatch):
    text = " ".join(f"{n % 977} Word{n % 53}" for n in range(60_000))
    wanted = simhash.text_fingerprints(pa.array([text, "x"]))[0]
    assert wanted == fingerprint(text)
    for step in (1, 1_000, 50_000):
        monkeypatch.setattr(simhash, "HASHED_AT_ONCE", step)
        if step > 1:
            assert simhash.text_fingerprints(pa.array([text, "x"]))[0] == wanted
        monkeypatch.setattr(simhash, "SLICE_BYTES", 100)
        short = text if step > 1 else text[:3_000]
        assert simhash.text_fingerprints(pa.array([short]))[0] == fingerprint(short)
        assert simhash.text_fingerprints(pa.array(["w" * 200 + " x "]))[0] == fingerprint("w" * 200 + " x")
        monkeypatch.undo()

    tracemalloc.start()
    simhash.text_fingerprints(pa.array([text * 75]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text) * 75


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_fingerprints_connect_like_all_pairs(spark, bits):
    chance = random.Random(5)
    prints = set()
    for _ in range(12):
        base = chance.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 5))) for _ in range(12)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "u long")
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= bits]
    wanted = groups(signed, near)
    assert bits == 0 or len(set(wanted.values())) < len(signed)
    for dense in (256, 1):
        links = [(r["u"], r["v"]) for r in simhash.close_fingerprints(table, bits, dense).collect()]
        assert groups(signed, links) == wanted


def test_groups_keep_one_document_each(spark, odd_docs, odd_rows):
    found = {(r["id"], r["simhash"]): r["group_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()}
    prints = {(i, fingerprint(text)) for i, text in odd_rows}
    assert len(found) == len(prints)
    assert found[8, fingerprint(odd_rows[8][1]) - (2**64 if fingerprint(odd_rows[8][1]) >> 63 else 0)] == 7
    assert found[2, 0] == 0

    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 7 in ids and 8 not in ids and None in ids and 1 not in ids and 2 not in ids


def test_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).select(F.count("*")).first()[0] == 0
