import pytest

#: Invented rows: nulls, empty and blank texts, one word, ties, copies, near copies and one long text.
PROSE = "the quick brown fox jumps over the lazy dog while the old cat sleeps near a warm stove and dreams of fish "
TEXTS = [
    None, "", " \n\t ", "word", "One two three", PROSE * 4, PROSE * 4, (PROSE * 4).upper(),
    " ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(390)) + " other end", "\n".join(["same line here"] * 30),
    "\n".join(f"line {i} has # some | marks" for i in range(40)), "é" * 70 + " naïve café 中文 😀 " * 9, "x" * 30_000, " ".join(f"v{i * 7}" for i in range(9000)),
]


@pytest.fixture(scope="session")
def documents(spark):
    """The texts with columns whose names clash with those that operators use inside."""
    rows = [(i * 3, t, None if i % 5 == 0 else ("en", "fr")[i % 2], None if i == 4 else f"s{i % 4}", "x", 1.5, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string, size double, n long")


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}
