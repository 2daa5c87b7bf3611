import pytest

#: Texts made up for these tests: nulls, copies, ties, very long texts and odd characters.
ODD_TEXTS = [
    None, "", "  ", "one", "the cat sat on the mat", "the cat sat on the mat", "The Cat sat\non the mat",
    "ünï cödé ▁ 日本語 \x00 tab\t.", "word " * 3000, "word " * 3000 + "end", "a-b.c,d!!! ###", "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a repeated row, a repeated id, a null id and columns named like results."""
    rows = [(i, t, "k", 0.5, "c") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (3, "another text under a known id", None, None, None), (None, "a text without an id", "k", 0.1, "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
