"""Models learn from texts that the tests make up; their scores are held against texts they did not see."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kiln.llm import jobs, language_model, toxicity

CALM = ["river", "stone", "garden", "window", "letter", "summer", "winter", "music", "bread", "paper"]
RUDE = ["numbskull", "dimwitted", "blockhead"]


def test_toxicity_reaches_unseen_texts_and_misspellings(spark, odd_docs, odd_rows):
    chance = random.Random(2)
    texts, labels = [], []
    for n in range(600):
        words = chance.choices(CALM, k=chance.randint(10, 40))
        if n % 4 == 0:
            words += chance.choices(RUDE, k=2)
        chance.shuffle(words)
        texts.append((n, " ".join(words)))
        labels.append((n, int(n % 4 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:400], (0, 1), (7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    scores = {r["id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    right = sum((scores[n] >= 0.3) == bool(toxic) for n, toxic in labels[400:])
    assert right >= 195

    misspelt = spark.createDataFrame([(1, "river stone garden numbskul dimwited"), (2, "river stone garden")], docs.schema)
    assert [r["doc_id"] for r in toxicity.drop_toxic(misspelt, model).collect()] == [2]
    odd = toxicity.score_documents(odd_docs, model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)


def test_toxicity_without_labels_of_one_class(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 0), (4, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit(odd_docs, known)
        assert toxicity.score_documents(odd_docs, model).where("score < 0.01").count() == odd_docs.count()
    assert toxicity.score_documents(no_docs, model).count() == 0


def tokens(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_base_scores_equal_a_plain_count(spark, odd_docs, odd_rows):
    learnt = [text for i, text in odd_rows if i is not None and i % 2]
    train = odd_docs.where("doc_id % 2 = 1")
    model, counts = language_model.train(train)
    found = language_model.score_documents(odd_docs, model, counts).collect()

    times = Counter(token for text in learnt for token in tokens(text))
    total = sum(times.values()) + len(times) + 1
    wanted = []
    for i, text in odd_rows:
        own = tokens(text)
        base = sum(math.log10((times[t] + 1) / total) for t in own)
        wanted.append((str(i), len(own), sum(t in times for t in own), round(base, 3)))
    assert model.tokens == sum(times.values())
    assert sorted((str(r["id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found) == sorted(wanted)


def test_history_improves_on_word_frequencies(spark):
    chance = random.Random(3)
    tongues = [[f"{start}{n}" for n in range(60)] for start in ("al", "be", "ko")]
    rows = [(n, " ".join(chance.choices(tongues[n % 3], k=80))) for n in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    options = language_model.ModelOptions(stride=1)
    model, counts = language_model.train(docs.where("doc_id < 700"), options=options)
    scores = language_model.score_documents(docs.where("doc_id >= 700"), model, counts, options=options).collect()
    assert sum(r["score"] for r in scores) > 0.95 * sum(r["base_score"] for r in scores)


def test_every_token_of_a_text_is_learnt_from(spark):
    """The last word repeats the one before it; texts of four tokens put each of their places at one distance."""
    texts = [(n, f"go {word} {word}") for n, word in enumerate(["red", "blue"] * 15_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    model, counts = language_model.train(docs)
    told = language_model.score_documents(docs.limit(2), model, counts).collect()
    assert all(row["score"] > row["base_score"] + 0.5 for row in told)


def test_history_tells_words_of_one_class_apart(spark):
    """Both second words are equally frequent and begin alike; only the word before tells which comes."""
    others = " ".join(f"other{n}" for n in range(500))
    texts = [(n, text) for n, text in enumerate([*["red wand", "blue wars"] * 10_000, others])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    options = language_model.ModelOptions(frequent=1)
    model, counts = language_model.train(docs, options=options)
    asked = spark.createDataFrame([(1, "red wand"), (2, "red wars")], docs.schema)
    told = {r["id"]: r["score"] for r in language_model.score_documents(asked, model, counts, options=options).collect()}
    assert told[1] > told[2] + 0.5


def test_weights_grow_with_the_vocabulary(spark):
    sizes = []
    for distinct in (10, 5_000):
        docs = spark.createDataFrame([(1, " ".join(f"w{n}" for n in range(distinct)))], "doc_id long, text string")
        model, _ = language_model.train(docs)
        sizes.append(model.weights.size)
    assert sizes[1] > max(sizes[0], 5_000)


def test_probabilities_add_up(spark):
    """Over every word that may come first, and the end, the model's probabilities sum to one."""
    docs = spark.createDataFrame([(1, "a b c a b"), (2, "b c d"), (3, "a")], "doc_id long, text string")
    options = language_model.ModelOptions(frequent=2, shared=3)
    model, counts = language_model.train(docs, options=options)
    # A text of one word scores that word and an end after it; its sum over words is below one.
    words = spark.createDataFrame(list(enumerate(["a", "b", "c", "d", ""])), "doc_id long, text string")
    scores = language_model.score_documents(words, model, counts, options=options).collect()
    assert 0 < sum(10 ** r["score"] for r in scores) <= 1


def test_language_model_without_texts(no_docs, odd_docs):
    model, counts = language_model.train(no_docs)
    scored = language_model.score_documents(odd_docs, model, counts)
    assert scored.where("n_known = 0 and base_score = 0").count() == odd_docs.count()
    assert language_model.score_documents(no_docs, model, counts).count() == 0


def test_scores_stay_finite_after_many_tokens_in_one_task(spark):
    texts = [(n, f"{word} tide " * 60) for n, word in enumerate(["high", "low", "spring"] * 1_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    model, counts = language_model.train(docs)
    assert np.isfinite(model.weights).all() and abs(model.weights).max() > 1
    told = language_model.score_documents(docs.limit(3), model, counts).collect()
    assert all(row["base_score"] < row["score"] < 0 for row in told)


def test_gradient_step_adds_up_repeated_places():
    """Each place moves once by the sum of its gradients, the features one after the other."""
    chance = np.random.default_rng(4)
    places = [chance.integers(0, 6_000, 9_000) for _ in range(3)]
    error = chance.uniform(-1, 1, 9_000).astype(np.float32)
    learnt = np.zeros(1 << 13, np.complex64)
    weights, squares = np.zeros(len(learnt)), np.zeros(len(learnt))
    for _ in range(2):
        language_model._descend(learnt, places, error, 0.1)
        for row in places:
            slopes = np.bincount(row, error, len(learnt))
            squares += slopes**2
            weights -= 0.1 * slopes / np.sqrt(squares + 1)
    assert np.allclose(learnt.real, weights, atol=1e-5) and np.allclose(learnt.imag, squares, rtol=1e-4, atol=1e-5)


def test_model_beats_word_frequencies_on_held_out_documents(spark, sf001):
    told = jobs.score_documents(spark, sf001).where("held_out")
    better, texts = told.select(F.count_if(F.col("score") > F.col("base_score")), F.count("*")).first()
    assert better > 0.9 * texts
