"""Documents built for the tests, ordinary ones and awkward ones."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Made-up words, with a few common ones per language."""
    r = random.Random(seed)
    common = {"en": ["the", "of", "and", "to"], "de": ["der", "und", "zu", "mit"], "fr": ["le", "et", "dans", "sur"], "es": ["el", "con", "para", "los"]}[lang]
    return " ".join(r.choice(common) if r.random() < 0.4 else "".join(r.choice("abcdefghilmnorstu") for _ in range(r.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows, clashing extra columns."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t", None, "a", 3), (4, prose(4, 60_000), "en", None, None),
            (5, prose(5, 200), "en", "a", 1), (5, prose(5, 200), "en", "a", 1), (6, prose(5, 200), "en", "b", 1),
            (7, "x" * 100_000, "de", "b", 2), (8, "word " * 500, "fr", "b", 2), (None, prose(9, 80), "es", "c", 2), (10, "é\U0001f600 \u0000 �", "es", "c", 2)]
    rows = [(*r, 0.5, "kept", 1, *[0] * 8) for r in rows]
    clashing = ["own_print", "first_id", "first_print", "mixed_id", "mixed_key", "Repeats", "text_key", "term_spans"]
    return spark.createDataFrame(rows, SCHEMA + ", score double, spans string, component_id int, " + ", ".join(f"{c} int" for c in clashing))


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(1, 9)] + [(5, None, None), (None, 1, 0)],
                                 "doc_id long, quality int, toxic int")
