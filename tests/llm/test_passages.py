import re

import numpy as np
import pytest

from kiln.llm import decontaminate
from kiln.llm.passages import PassageIndex

ITEMS = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"),
    (2, "Short item, here!"),
    (3, "alpha beta gamma delta epsilon zeta eta theta iota kappa and more"),
    (4, None),
    (5, "..."),
    (None, "nameless words of a benchmark"),
]


def words(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, window=10):
    sequence, hit, items = words(text), set(), set()
    for item, phrase in ITEMS:
        phrase = words(phrase)
        for start in range(max(1, len(phrase) - window + 1) if phrase else 0):
            part = phrase[start : start + window]
            for at in range(len(sequence) - len(part) + 1):
                if sequence[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    items.add("" if item is None else str(item))
    return len(sequence), len(hit), sorted(items)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def leaking(spark):
    texts = [
        "x ALPHA beta; gamma delta epsilon zeta eta theta iota kappa lambda mu y",
        "alpha beta gamma delta epsilon zeta eta theta iota",
        "a short item here, short item HERE and nameless words of a benchmark",
        "short item here",
        "short item",
        "clean text stays",
    ]
    return spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")


def test_index_finds_what_a_scan_finds():
    chance = np.random.default_rng(1)
    for turn in range(60):
        symbols = int(chance.integers(1, 6))
        codes = chance.integers(0, symbols + 1, int(chance.integers(0, 200)))
        if turn % 3 == 0:
            codes = np.tile(codes[:15], 8)
        rows = np.concatenate([[0], np.sort(chance.integers(0, len(codes) + 1, 3)), [len(codes)]])
        phrases = [chance.integers(1, symbols + 1, int(chance.integers(2, 7))) for _ in range(20)]
        lengths = np.array([len(p) for p in phrases])
        table = np.zeros((len(phrases), lengths.max()), np.int64)
        for i, phrase in enumerate(phrases):
            table[i, -len(phrase) :] = phrase
        found = PassageIndex(codes, rows, symbols, int(lengths.min()), sample=4).find(table, lengths)
        wanted = [
            (i, at)
            for i, phrase in enumerate(phrases)
            for start, end in zip(rows[:-1], rows[1:])
            for at in range(start, end - len(phrase) + 1)
            if (codes[at : at + len(phrase)] == phrase).all()
        ]
        assert sorted(zip(*map(np.ndarray.tolist, found))) == sorted(wanted)


def test_passages_are_found_in_any_number_of_blocks(benchmark, leaking, odd_docs):
    docs = leaking.unionByName(odd_docs.select("doc_id", "text"))
    wanted = sorted((str(r["doc_id"]), *brute(r["text"])) for r in docs.collect())
    for block_bytes, per_pass in ((1 << 20, 4), (40, 99), (40, 1), (100, 2)):
        found = decontaminate.find_passages(docs, benchmark, block_bytes=block_bytes, blocks_per_pass=per_pass).collect()
        assert sorted((str(r["id"]), r["n_words"], r["n_hit"], list(r["items"])) for r in found) == wanted


def test_one_pass_holds_its_own_blocks_only(benchmark):
    passes = decontaminate.phrase_passes(benchmark, "item_id", "text", 10, 40, 2)
    held = [build() for build in passes]
    assert len(held) > 2 and all(len(blocks) <= 2 for blocks in held)
    found = {item for blocks in held for block in blocks for items in block.items for item in items}
    assert found == {"", "1", "2", "3"}


def test_a_cut_that_joins_a_phrase_of_another_pass(spark):
    items = spark.createDataFrame([(n, text) for n, text in enumerate(["one two three", "four five", "six seven", "eight nine"])], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a one four six eight nine seven five two three b"), (2, "one two four")], "doc_id long, text string")
    left = decontaminate.remove_passages(docs, items, block_bytes=16, blocks_per_pass=1)
    assert {row["doc_id"]: row["text"].split() for row in left.collect()} == {1: ["a", "b"], 2: ["one", "two", "four"]}


@pytest.mark.parametrize("per_pass", [4, 1])
def test_removal_leaves_no_passage_and_no_other_change(benchmark, leaking, odd_docs, per_pass):
    block_bytes = decontaminate.BLOCK_BYTES if per_pass > 1 else 60
    removed = decontaminate.remove_passages(leaking, benchmark, block_bytes=block_bytes, blocks_per_pass=per_pass)
    left = {r["doc_id"]: r["text"] for r in removed.collect()}
    assert left == {
        100: "x  y",
        101: "alpha beta gamma delta epsilon zeta eta theta iota",
        102: "a  and ",
        104: "short item",
        105: "clean text stays",
    }
    assert decontaminate.remove_passages(odd_docs, benchmark).exceptAll(odd_docs).count() == 0


def test_empty_tables(benchmark, leaking, no_docs):
    assert decontaminate.find_passages(no_docs, benchmark).count() == 0
    assert decontaminate.find_passages(leaking, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.remove_passages(leaking, benchmark.limit(0)).count() == leaking.count()
