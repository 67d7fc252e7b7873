"""Small document tables built by the tests; all texts are invented."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, component string, matches string, _id string, _later string, id string, row string, later string, part string"


def documents(spark, *rows):
    """(doc_id, text[, source]) rows, beside columns whose names the operators use themselves."""
    data = [(i, t, "en", s[0] if s else "web", len(t or ""), 7, "x", "y", *"abcdef") for i, t, *s in rows]
    return spark.createDataFrame(data, DOCS)


def words(n: int, seed: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdefghijklmnop", k=random_.randint(2, 9))) for _ in range(n)]
