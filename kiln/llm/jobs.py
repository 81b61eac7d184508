"""Corpus jobs over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import collocations, decontaminate, encoding, language_model, quality, sharding, simhash, token_counts, token_files, toxicity, url_rules, warc
from kiln.session import new_output_dir
from kiln.sources.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document (three-word shingles, three bits)."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def judge_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition measures of every document, and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def assign_document_shards(spark: SparkSession, folder: str, map_path: str | None = None) -> DataFrame:
    """Put every document into one of 16 shards of near-equal bytes, at a fixed place in its shard.

    The slot map is stored at ``map_path``, else in a new folder of the session's work folder.
    """
    path = map_path or new_output_dir(spark, "slot-map")
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), path, shards=16)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "slot_id",
        "next_shard",
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items found."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.find_passages(documents, benchmark, window=10).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out quarter."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score_documents(documents, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = encoding.read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = encoding.encode_documents(read_table(spark, folder, "documents"), ranks)
    return encoding.decode_documents(encoded, ranks).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_document_tokens(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None, token_path: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to files, then read them back: each document's place, length and checksum.

    Files go to ``token_path``, else to a new folder of the session's work folder.
    """
    tokenizer = token_files.read_tokenizer(tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    documents = read_table(spark, folder, "documents")
    segments = token_files.write_token_files(documents, token_path or new_output_dir(spark, "tokens"), tokenizer)
    return token_files.read_token_files(segments).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    vocabulary = token_counts.read_vocabulary(tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary, budget=2048)
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fitting_chars"
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL; pages that none fits are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def archive_pages(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Archive every page as a WARC record, then read the archives back: one row per record.

    Archives go to ``archive_path``, else to a new folder of the session's work folder.
    """
    pages = read_table(spark, folder, "pages")
    archives = warc.write_archives(pages, archive_path or new_output_dir(spark, "archives"))
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(archives, payloads=False).select(
        F.col("id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "url",
        "intact",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text by word frequencies and by a language model.

    Both learn from six sevenths of the documents; the rest is held out.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model, counts = language_model.train(documents.where(~F.coalesce(held_out, F.lit(False))))
    scored = language_model.score_documents(documents, model, counts).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def rank_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language, among those that occur 100 times or more."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"), least=100, longest=5, top=2000)
