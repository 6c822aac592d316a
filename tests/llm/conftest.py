import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows, a column named like one the operators add."""
    prose = " ".join(f"word{n} and{n * 7 % 31} then{n * 3 % 17}" for n in range(80))
    edited = prose.replace("word40", "changed")
    rows = [
        (1, prose, "en", "a"), (2, edited, "en", "a"), (2, edited, "en", "a"), (3, None, None, "b"), (4, "", "en", None),
        (5, "?! ...", "en", "b"), (None, prose + " more", "en", "b"), (6, "short text", "fr", "b"),
        (7, " ".join(f"x{n}" for n in range(60_000)), "de", "c"), (None, None, None, None),
    ]
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, lang string, source string, found string")
