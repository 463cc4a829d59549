"""Small made-up documents with every oddity that the operators must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, slot string, epoch string, key string, runs string, text_hash string, n_lines string"
CLASHING = tuple("kept as it is" for _ in range(8))


def made_up_texts() -> list[tuple]:
    """Copies, near copies, shared passages and lines, empty, null, very long and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 8))) for _ in range(3000)]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) for _ in range(n)]

    base, passage = prose(300), " ".join(prose(60))
    lines = [" ".join(prose(6)) for _ in range(8)]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "one two", "One TWO", "É é\x0bz", " ".join(base), " ".join(base).upper()]
    for _ in range(12):
        near = list(base)
        for at in rng.sample(range(300), rng.randint(1, 12)):
            near[at] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(prose(40)) + "\t" + passage + "  " + " ".join(prose(30)) for _ in range(4)]
    texts += ["\n".join([" ".join(prose(5)), *lines[k:], " ".join(prose(5))]) for k in range(4)]
    texts += ["\n".join(["same line"] * 30), " ".join(prose(30_000)), "x" * 50_000]
    texts += [" ".join(prose(rng.randint(3, 200))) for _ in range(40)]
    rng.shuffle(texts)
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["web1", "web2", "news1", None])) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (rows[6][0], "another text with an old id", "en", "web1"), (None, "one two", "en", None)]
    return rows


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame([(*row, *CLASHING) for row in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
