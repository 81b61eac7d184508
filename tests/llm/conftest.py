import pytest

#: Texts made up for the tests, with all that raw text may hold.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "Äpfel, Öl und 中文字 don't we'll 12³   x\x1cy",
    "a a a a a a a a a a",
    "the cat sat on the mat. " * 3,
    "the cat sat on the mat. " * 3,
    "long " * 30_000 + "end.",
    "\n\nfirst line.\nfirst line.\r\n\n",
    "   three  spaces\n\n  and 'quotes' 's 've ''s",
]


@pytest.fixture(scope="session")
def odd_rows():
    """Ids and texts: a null id, a repeated id and a whole row twice among them."""
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    return [*rows, (None, "no id here"), (3, "one"), (3, "another text of document three")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with further columns whose names operators use themselves."""
    rows = [(i, text, f"x{i}", 1, "b") for i, text in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, part int, block string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
