"""From raw documents to training tokens, in five stages.

``run`` applies the stages to the table ``documents`` of a folder.  Each stage
takes what its predecessor kept, stored as a table, so a failed stage starts
again from there.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import decontaminate, encoding, quality, simhash, toxicity
from kiln.llm.jobs import tokenizer_file
from kiln.session import cut_lineage
from kiln.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of its texts as they are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones scores 0.3 or more."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model, threshold=0.3)


def remove_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk lines, and documents that are junk or lose too much text."""
    return _measured(quality.clean_documents(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ten or more words that benchmark items hold out of the texts.

    An item of fewer than ten words is a passage of its own, so it goes wherever it occurs whole.
    """
    return _measured(decontaminate.remove_passages(docs, read_table(spark, folder, "benchmark"), window=10))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, tokens``, four bytes a token."""
    ranks = encoding.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = encoding.encode_documents(docs, ranks)
    return encoded.select(F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents and passages that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
