import re
from collections import Counter

from kiln.llm import quality

MENU = "Home | News | Sport | Weather | Shop | Contact"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_measures_equal_a_plain_count(spark, odd_docs, odd_rows):
    found = quality.judge_documents(odd_docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((str(r["id"]), *(r[n] for n in names)) for r in found) == sorted(
        (str(i), *measures(text)) for i, text in odd_rows
    )


def test_bad_lines_go_and_junk_is_rejected(spark):
    lines = [" ".join(f"word{n}{chr(97 + k)}" for k in range(12)) + "." for n in range(8)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join([lines[0], MENU, *lines[1:], "All rights reserved."])),
        (3, "\n".join([lines[0], MENU * 10])),
        (4, " ".join(f"WORD{n}!!" for n in range(40))),
        (5, "Too short."),
        (6, None),
    ]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    assert {r["id"]: r["kept"] for r in quality.judge_documents(docs).collect()} == {n: n < 3 for n in range(1, 7)}
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: "\n".join(lines), 2: "\n".join(lines)}


def test_sentences_end_in_any_script(spark):
    lines = {
        "हिन्दी में यह एक वाक्य है।": True,
        "главная новости контакт": False,
        "これ は 文 です。": True,
        "هل هذا سؤال؟": True,
        "Startseite Kontakt Über": False,
    }
    docs = spark.createDataFrame([(n, "\n".join([line] * 2)) for n, line in enumerate(lines)], "doc_id int, text string")
    found = {r["id"]: r["n_lost_words"] == 0 for r in quality.judge_documents(docs).collect()}
    assert found == dict(enumerate(lines.values()))


def test_no_documents(no_docs):
    assert quality.judge_documents(no_docs).count() == quality.clean_documents(no_docs).count() == 0
