"""The corpus jobs and the pipeline over whole small tables, against plain Python."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kiln.llm import encoding, jobs
from kiln.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def held_out(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of == 2


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def sorted_rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def test_token_digests(spark, folder, texts):
    ranks = encoding.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=encoding.PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = []
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        wanted.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = sorted_rows(jobs.encode_and_decode(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == sorted(wanted, key=str)


def test_token_counts_and_files(spark, folder, texts):
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    wanted = []
    for i, text in texts:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        wanted.append((i, len((text or "").encode()), tokens, tokens > 2048))
    found = sorted_rows(jobs.count_document_tokens(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert found == sorted(wanted, key=str)

    library, start, wanted = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json")), 0, []
    for i, text in sorted(texts, key=lambda row: row[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    found = sorted_rows(jobs.write_document_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    assert found == sorted(wanted, key=str)


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, text in texts:
        words = WORD.findall(lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    found = sorted_rows(jobs.group_near_copies(spark, folder), "doc_id", "fingerprint", "component_id")
    assert found == sorted(((i, f"{prints[i]:016x}", find(i)) for i in ids), key=str)


def test_benchmark_passages(spark, folder, texts):
    windows = {}
    for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect():
        words = BENCHMARK_WORD.findall(lowered(r["text"]))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(r["item_id"]))
    lengths, wanted = sorted({len(w) for w in windows}), []
    for i, text in texts:
        words, hit, items = BENCHMARK_WORD.findall(lowered(text)), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(words[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted.append((i, len(words), len(hit), len(items), digest, bool(hit)))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted_rows(jobs.find_benchmark_passages(spark, folder), *columns) == sorted(wanted, key=str)


def test_language_model_scores(spark, folder, texts):
    counts = Counter()
    for i, text in texts:
        if not held_out(i, 7):
            counts.update([*WORD.findall(lowered(text)), None])
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in jobs.score_documents(spark, folder).collect()}
    assert found.keys() == dict(texts).keys()
    for i, text in texts:
        tokens, row = [*WORD.findall(lowered(text)), None], found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out(i, 7), len(tokens), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert math.isfinite(row["score"]) and row["score"] <= 0


def test_toxicity_and_quality_cover_every_document(spark, folder, texts):
    toxic = jobs.score_toxicity(spark, folder).collect()
    assert sorted(r["doc_id"] for r in toxic) == sorted(dict(texts))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) and r["held_out"] == held_out(r["doc_id"], 4) for r in toxic)
    judged = {r["doc_id"]: r for r in jobs.judge_text_quality(spark, folder).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        assert (judged[i]["n_words"], judged[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert not (judged[i]["kept"] and (judged[i]["base_failed"] or len(words) < 20))


def test_every_stage_of_the_pipeline_takes_effect(spark, folder):
    docs, kept = read_table(spark, folder, "documents").persist(), []
    columns = docs.schema.names
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).persist()
        assert after.columns == columns and [f.dataType for f in after.schema] == [f.dataType for f in docs.schema]
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        assert after.where("n_chars != char_length(text)").count() == 0
        kept.append(after.count())
        docs = after
    assert kept == sorted(kept, reverse=True) and 0 < kept[-1] < read_table(spark, folder, "documents").count()
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "tokens"] and found.where(F.octet_length("tokens") != 4 * F.col("n_tokens")).count() == 0
    # The toxicity model is fitted anew, so only the number of documents is compared.
    assert abs(found.count() - kept[-1]) <= 0.05 * kept[-1] + 1
