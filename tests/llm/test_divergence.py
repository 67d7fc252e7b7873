"""Divergence of sources against sums over all terms in Python's whole numbers."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from doctally.llm.source_divergence import _term_counts, source_divergence
from tests.llm.frames import documents


def expected(rows, least, top):
    """rows: (lang, source, text), without nulls."""
    groups, docs = {}, {}
    for lang, source, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        groups.setdefault((lang, source), Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    out = {}
    for lang, found in docs.items():
        kept = [t for t, d in found.items() if d >= least]
        sources = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts, kept=kept):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i + 1): (item, -v) for i, (v, _, item) in enumerate(items)}
    return out


def found(docs, **options):
    rows = source_divergence(docs, **options).collect()
    got = {(r.lang, r.source, r.part, r.rank): (r.item, r.value) for r in rows}
    assert len(got) == len(rows)
    return got


def test_divergence_equals_a_sum_over_all_terms(spark):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghijklmnopq" for b in ("x", "Y", "é", "ß", "字")]
    rows = []
    for i in range(300):
        drawn = pick.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=pick.choice([0, 1, 5, 200]))
        rows.append((pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "b", "c", None]), " 7-".join(drawn)))
    rows += [("xx", "a", "once"), ("xx", "b", None), ("xx", "c", "1 2 3"), ("yy", "alone", "w w w"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    plain = [tuple(x or "" for x in r) for r in rows]
    assert found(docs, top_terms=20) == expected(plain, 3, 20)
    assert found(docs, least_documents=1) == expected(plain, 1, 200)


def test_odd_tables_of_sources(spark):
    docs = documents(spark, (1, "a a b", "s"), (2, "a", "t"), (3, None, "u"), (3, "A. a", None))
    assert found(docs) == expected([("en", "s", "a a b"), ("en", "t", "a"), ("en", "u", ""), ("en", "", "A. a")], 3, 200)
    assert found(docs.limit(0)) == {}


def test_counting_terms_takes_bounded_memory():
    """A batch of long texts is counted in pieces, and no occurrence is lost."""
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(pick.choices(letters, k=8)) for _ in range(50_000)]
    texts = [" ".join(pick.choices(words, k=6_000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 400, "source": ["a", "b"] * 200, "text": texts})
    tracemalloc.start()
    n = docs = 0
    for counted in _term_counts(iter([batch])):
        n += sum(counted["n"].to_pylist())
        docs += sum(counted["docs"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n, docs) == (400 * 6_000, sum(len(set(t.split())) for t in texts))
    assert peak < 160 << 20
