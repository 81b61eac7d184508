import os
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from kiln.llm import encoding, token_counts
from kiln.llm.jobs import tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return encoding.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library_and_decodes_back(odd_docs, odd_rows, ranks):
    library = tiktoken.Encoding("test", pat_str=encoding.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encoding.encode_documents(odd_docs, ranks)
    found = encoding.decode_documents(encoded, ranks).collect()
    wanted = []
    for i, text in odd_rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((str(i), struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()))
    assert sorted((str(r["id"]), bytes(r["tokens"]), bytes(r["decoded"])) for r in found) == sorted(wanted)


def test_equal_blocks_are_told_apart(spark, ranks):
    docs = spark.createDataFrame([(1, "same text")], "doc_id long, text string")
    doubled = docs.unionByName(docs)
    assert encoding.encode_documents(doubled, ranks).where("octet_length(tokens) = 8").count() == 2


def test_counts_equal_the_library(spark, odd_docs, odd_rows, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    special = [(50, "<|endoftext|>ab's<|startoftext|>'s <|endoftext|"), (51, "ΑΣ İstanbul e\u0301")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(special, "doc_id long, text string"))
    vocabulary = token_counts.read_vocabulary(tokenizer_path)
    budget = 5
    found = token_counts.count_tokens(docs, vocabulary, budget=budget).collect()

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    rows = [*odd_rows, *special]
    assert sorted((str(r["id"]), r["n_bytes"], r["n_tokens"]) for r in found) == sorted(
        (str(i), len((text or "").encode()), tokens(text or "")) for i, text in rows
    )
    texts = {i: token_counts.normalized(text or "") for i, text in odd_rows if i not in (3, None)}
    for row in found:
        if row["id"] in texts:
            text, end = texts[row["id"]], row["fitting_chars"]
            assert tokens(text[:end]) <= budget
            assert end == len(text) or all(tokens(text[: end + more]) > budget for more in range(1, 4))


def test_budgets_are_answered_from_stored_words(spark, tokenizer_path):
    text = "a b c d e f g <|endoftext|><|endoftext|>"
    docs = spark.createDataFrame([(1, text), (2, "<|endoftext|> a b"), (3, None), (4, " ")], "doc_id long, text string")
    vocabulary = token_counts.read_vocabulary(tokenizer_path)
    counted = token_counts.count_tokens(docs, vocabulary, budget=5, keep_words=True)
    assert {r["id"]: (r["n_tokens"], r["fitting_chars"]) for r in counted.collect()} == {1: (9, 10), 2: (3, 5), 3: (0, 0), 4: (0, 1)}
    for budget, wanted in ((0, [0, 0, 0, 1]), (2, [4, 4, 0, 1]), (7, [14, 5, 0, 1]), (8, [15, 5, 0, 1]), (9, [16, 5, 0, 1])):
        found = token_counts.fitting_words(counted, budget).orderBy("id").collect()
        assert [r["word_chars"] for r in found] == wanted


def test_every_prefix_of_a_word_is_counted(tokenizer_path):
    library, vocabulary = Tokenizer.from_file(tokenizer_path), token_counts.read_vocabulary(tokenizer_path)
    words = ["schmetterling", "disgustingly", "aaaaaaaaaa", "thethethe"]
    for word in words:
        wanted = [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(1, len(word) + 1)]
        assert vocabulary.prefix_counts(word.encode()) == wanted
    inputs = sorted(word.encode() for word in words)
    assert list(vocabulary.word_counts(inputs)) == [vocabulary.prefix_counts(word)[-1] for word in inputs]


def test_no_documents(no_docs, ranks, tokenizer_path):
    assert encoding.encode_documents(no_docs, ranks).count() == 0
    assert token_counts.count_tokens(no_docs, token_counts.read_vocabulary(tokenizer_path)).count() == 0
