"""Quality rules and the source mix."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from doctally.llm.line_quality import clean, judge
from doctally.llm.mixing import highest_quotients, mixed_documents, plan_mix
from tests.llm.frames import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_single_documents(spark):
    texts = [None, "", " \n\t", "one", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "é# *ü |　<>", "a b c d a b c e b c d", "w " * 5000]
    found = judge(documents(spark, *enumerate(texts))).collect()
    counts = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert counts == {i: expected_counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed and not r.kept for r in found)


def test_shared_lines_go_and_depleted_documents_with_them(spark):
    notice = " ".join(words(60, 1))
    rows = [(i, f"{notice}\n" + " ".join(words(60, 100 + i)), "a") for i in range(30)]
    rows += [(50, notice.upper() + "\n" + " ".join(words(5, 9)), "a"), (51, notice + "\nown words", "b"), (52, notice + "\nown words", None)]
    copied = " ".join(words(70, 5))
    rows += [(100 + i, copied, "a") for i in range(40)]
    docs = documents(spark, *rows)
    found = {r.doc_id: r for r in judge(docs).collect()}
    assert found[0].boilerplate_words == 0 and found[0].kept, "the first document keeps the line"
    assert all(found[i].boilerplate_words == 60 and found[i].kept for i in range(1, 30))
    assert not found[50].kept and not found[50].base_failed
    assert found[51].kept and found[52].kept, "other hosts have the line once"
    assert all(found[100 + i].kept for i in range(40)), "copies of one text are one document"
    cleaned = {r.doc_id: r for r in clean(docs).collect()}
    assert set(cleaned) == {i for i, r in found.items() if r.kept} and clean(docs).columns == docs.columns
    assert cleaned[7].text == rows[7][1].split("\n")[1] and cleaned[0].text == rows[0][1]
    assert judge(docs.limit(0)).count() == clean(docs.limit(0)).count() == 0


def test_a_notice_is_boilerplate_in_a_host_of_any_size(spark):
    notice, rare = " ".join(words(60, 1)), " ".join(words(60, 2))
    shared = {**dict.fromkeys(range(21), notice), **dict.fromkeys(range(30, 50), rare)}
    rows = [(i, f"{shared.get(i, '')}\n" + " ".join(words(9 if i in shared else 60, 100 + i)), "a") for i in range(600)]
    found = {r.doc_id: r for r in judge(documents(spark, *rows)).collect()}
    assert {i for i, r in found.items() if not r.kept} == set(range(1, 21))


def test_highest_quotients_equal_a_count_seat_by_seat(spark):
    votes = {"a": 53000, "b": 24000, "c": 23000, "d": 1, "e": 24000}
    for seats in (0, 1, 7, 100, 1001):
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            best = min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))
            won[best] += 1
        table = spark.createDataFrame([(p, v, seats, 0) for p, v in votes.items()], "party string, votes long, seats long, all int")
        found = highest_quotients(table, "votes", "seats", "party", ["all"]).collect()
        assert {r.party: r.quota for r in found} == won


def test_a_mix_meets_its_targets(spark):
    rows = [(i, " ".join(words(20 + i % 90, i)), "abc"[i % 3] if i % 7 else None) for i in range(400)]
    rows += [(900, None, "a"), (901, " ", "empty"), (None, "a few words", "b"), (5, "again", "b"), (5, "again", "b")]
    docs = documents(spark, *rows)
    weights = {"a": 5, "b": 1, "c": 1, None: 1, "empty": 1}

    def weigh(sources):
        cases = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), w) for s, w in weights.items()])
        return sources.withColumn("weight", cases)

    plan = plan_mix(docs, weigh, share=1.5).cache()
    assert plan.count() == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in plan.collect())
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    by_size = {r.source_size: r for r in plan.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    targets, rest, full = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set()
    while rest > 1e-6:  # share out by weight, and again what exceeds twice a source's size
        open_ = [s for s in sizes if s not in full]
        shares = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        rest = 0.0
        for source, part in shares.items():
            targets[source] += part
            if targets[source] >= 2 * sizes[source]:
                rest += targets[source] - 2 * sizes[source]
                targets[source] = 2 * sizes[source]
                full.add(source)
    assert {"a", None} < full
    for source in ("a", "b", "c", None):
        assert abs(by_size[sizes[source]].target - targets[source]) < 1e-3
    assert by_size[sizes["a"]].taken == 2 * sizes["a"]
    assert all(abs(r.taken - r.target) <= 0.03 * r.target + 64 for r in by_size.values())
    assert plan.exceptAll(plan_mix(docs.repartition(7), weigh, share=1.5)).count() == 0
    mixed = mixed_documents(docs.filter("doc_id <> 5"), plan.filter("doc_id <> 5"))
    taken = plan.filter("doc_id <> 5").agg(F.sum("taken")).first()[0]
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == taken
    assert plan_mix(docs.limit(0), weigh, share=1.5).count() == 0
