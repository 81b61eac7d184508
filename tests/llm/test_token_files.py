import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiln.llm import jobs, token_files
from kiln.session import new_output_dir


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 200, 50_000, 2**32 - 1])
def test_any_token_is_read_from_its_own_bytes(top):
    chance = np.random.default_rng(top)
    ids = (chance.random(5_000) ** 4 * top).astype(np.uint32)
    data, touched = token_files.pack_ids(ids), []

    def read(at, size):
        touched.append(size)
        return data[at : at + size]

    packed = token_files.PackedIds(read)
    assert len(packed) == len(ids)
    assert np.array_equal(packed.between(0, len(ids)), ids)
    for start, end in [(0, 0), (511, 513), (1_000, 3_000), (4_999, 5_000)]:
        assert np.array_equal(packed.between(start, end), ids[start:end])
    touched.clear()
    assert [packed[i] for i in (0, 1_234, 4_999)] == ids[[0, 1_234, 4_999]].tolist()
    assert max(touched) <= 64
    with pytest.raises(IndexError):
        packed.between(4_999, 5_001)


def test_no_ids():
    data = token_files.pack_ids(np.empty(0, np.uint32))
    assert len(token_files.PackedIds(lambda at, size: data[at : at + size])) == 0


def test_files_hold_what_the_library_encodes(spark, odd_docs, odd_rows, path):
    library = Tokenizer.from_file(path)
    special = [(50, "<|endoftext|>ab's<|endoftext|><|endoftext|> x <|endoftext|"), (51, "<|endoftext|>"), (-5, "!!")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(special, "doc_id long, text string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tokenizer = token_files.read_tokenizer(path)
        segments = token_files.write_token_files(docs, new_output_dir(spark, "tokens"), tokenizer, segment_tokens=20)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert segments.count() > segments.select("path").distinct().count() > 1
    found = sorted(token_files.read_token_files(segments).collect(), key=lambda row: row["start"])

    def ids(text):
        return np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()

    rows = [*odd_rows, *special]
    assert sorted((str(r["id"]), bytes(r["tokens"])) for r in found) == sorted((str(i), ids(text)) for i, text in rows)
    order = [r["id"] for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    sizes = [len(r["tokens"]) // 4 for r in found]
    assert [r["start"] for r in found] == [sum(sizes[:n]) for n in range(len(sizes))]


def test_no_documents(spark, no_docs, path):
    segments = token_files.write_token_files(no_docs, new_output_dir(spark, "tokens"), token_files.read_tokenizer(path))
    assert token_files.read_token_files(segments).count() == 0


def test_job_over_a_folder(spark, data_root, path):
    folder = os.path.join(data_root, "sf0.001")
    library, start, wanted = Tokenizer.from_file(path), 0, []
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = jobs.write_document_tokens(spark, folder)
    assert [tuple(row) for row in found.orderBy("doc_id").collect()] == wanted
