"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, row string, class string"
SYLLABLES = {"en": "the ing and er on th".split(), "de": "sch ung ein ß ich zu".split(), "th": "การ ที่ ใน ของ เป็น ๆ".split()}


def sentence(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus_rows():
    """Texts with exact and near copies, odd white space, a very long and a one-word text, nulls and empty ones."""
    draw = random.Random(5)
    texts = [(sentence(draw, lang, draw.choice([3, 12, 60, 200])), lang) for lang in ("en", "de", "th") for _ in range(25)]
    base = texts[3][0]
    for i in range(12):  # near copies of one another, and exact ones with other white space
        words = sentence(random.Random(1), "en", 150).split()
        words[i * 9] = f"edit{i}"
        texts += [(" ".join(words), "en"), ("\n".join(words), None)]
    texts += [(base, "en"), (f" {base}\t\n", "en"), (sentence(draw, "en", 30000), "en"), ("x" * 50000, None), ("one", "en"), ("", "de"), (None, "de"), (" \n", None), ("1 2 3 !", "en"), ("a\x00b c\x85d e\xa0f", "en"), ("İi̇ A😀B", "de")]
    return [(i + 100, t, lang, None if i % 7 == 0 else f"s{i % 3}", None, "x", "y", "z", "c") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    """The rows with extra columns whose names clash with those that operators use inside."""
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_corpus(spark):
    return spark.createDataFrame([], SCHEMA)
