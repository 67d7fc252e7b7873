"""Token files, token counts under edits, the archive, benchmark matches, secrets and toxicity."""

import base64
import datetime as dt
import hashlib
import json
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from doctally.llm.archive import read_archive, record_bytes, write_archive
from doctally.llm.queries import tokenizer_definition
from doctally.llm.secrets import secret_spans, secrets_column
from doctally.llm.subword_classifier import features
from doctally.llm.suffix_match import match_column, without_matches, words_hit
from doctally.llm.token_edits import CountTree, count_edited
from doctally.llm.token_shards import count_token, read_documents, write_shards
from doctally.llm.tokenizing import Encoder
from doctally.llm.toxicity import fit, score_column
from doctally.llm.wavelet_matrix import WaveletMatrix
from tests.llm.frames import documents, words

PIECES = ["a", "b ", "  ", " ", "\n", "the", " of", "é", "'s", "12", "!!", "　", "\t", "\r\n", " \n ", "many words " * 60]
DER = bytes([0x02, 1, 0, 0x30, 5, 0x06, 3, 43, 101, 112, 0x04, 34, 0x04, 32, *range(32)])
KEY = bytes([0x30, len(DER)]) + DER  # a made-up key with the structure of a real one


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


@pytest.fixture(scope="module")
def tokenizer(definition):
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(definition)
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_edits_equal_the_tokenizer(definition, tokenizer):
    encode, choose = Encoder(definition).encode, random.Random(2)
    for _ in range(300):
        text = "".join(choose.choices(PIECES, k=choose.randint(0, 40)))
        assert encode(text).tolist() == tokenizer(text)
        tree = CountTree.of(text, encode)
        for _ in range(3):
            start = choose.randint(0, len(text))
            end = choose.randint(start, min(len(text), start + 300))
            new = "".join(choose.choices(PIECES, k=choose.randint(0, 3)))
            tree.replace(start, end, new, encode)
            text = text[:start] + new + text[end:]
            assert (tree.text, tree.n_tokens) == (text, len(tokenizer(text)))


def test_words_are_remembered_while_many_new_ones_come(definition, monkeypatch):
    encoder = Encoder(definition)
    texts = [" ".join(f"w{i}" for i in range(start, start + 100_000)) for start in range(0, 800_000, 100_000)]
    before = [encoder.encode(text) for text in texts]
    monkeypatch.setattr(encoder, "_encode", lambda texts: pytest.fail("known words were encoded again"))
    assert all((encoder.encode(text) == ids).all() for text, ids in zip(texts, before, strict=True))


def test_an_edit_encodes_only_its_surroundings(spark, definition, tokenizer):
    text = " ".join(words(20_000, 4))
    edits = "array(named_struct('start', 50000, 'end', 50010, 'replacement', 'new words'))"
    docs = documents(spark, (1, text), (2, None), (None, "a b")).withColumn("edits", F.expr(f"if(doc_id = 1, {edits}, null)"))
    found = {r.doc_id: r for r in count_edited(docs, definition).collect()}
    assert found[1].n_before == len(tokenizer(text)) and found[1].encoded_chars < 2000
    assert found[1].n_after == len(tokenizer(text[:50000] + "new words" + text[50010:]))
    assert (found[2].n_before, found[2].n_after, found[None].n_after) == (0, 0, len(tokenizer("a b")))


def test_wavelet_matrix_answers_like_the_plain_sequence():
    for n in (0, 1, 7, 8, 9, 700):
        values = np.random.default_rng(n).integers(0, 70, n)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes())
        assert matrix.values().tolist() == [matrix.access(i) for i in range(n)] == values.tolist()
        for value in {*values.tolist(), 71, 5000}:
            places = np.flatnonzero(values == value)
            assert matrix.count(value) == len(places)
            assert matrix.count(value, n // 3, n // 2) == ((places >= n // 3) & (places < n // 2)).sum()
            assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()
            with pytest.raises(IndexError):
                matrix.find(value, len(places))


def test_token_files_give_every_document_back(spark, definition, tokenizer, scratch):
    rows = [(9, "some words here"), (3, None), (5, ""), (7, "x " * 9000), (3, "again"), (None, "no id"), *((100 + i, " ".join(words(30, i))) for i in range(200))]
    path = os.path.join(scratch, "shards")
    write_shards(documents(spark, *rows).repartition(5), path, definition, end_id=2)
    found = read_documents(spark, path).orderBy("start").collect()
    assert [r.id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted(map(tuple, (r.tokens for r in found))) == sorted((*tokenizer(t), 2) for _, t in rows)
    start = 0
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.tokens))
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, dtype="<u4").tobytes())
        start += r.n_tokens
    assert count_token(spark, path, 2) == len(rows)
    write_shards(documents(spark, *rows).limit(0), path + "-empty", definition, end_id=2)
    assert read_documents(spark, path + "-empty").count() == 0


def test_tokens_are_not_shuffled_to_find_their_places(spark, definition, scratch):
    path, setting = os.path.join(scratch, "placed"), "spark.sql.autoBroadcastJoinThreshold"
    write_shards(documents(spark, *((i, " ".join(words(30, i))) for i in range(20))).repartition(3), path, definition, end_id=2)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the files were too large to be sent to every task
    try:
        plan = read_documents(spark, path)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("BroadcastHashJoin") == 1


def test_archive_round_trip(spark, scratch):
    long, short = "é" * 60, "brief"
    rows = [(4, "http://a/", long), (2, "http://b/\r\nX: y", long), (8, None, long), (3, "http://c/", short), (5, "http://d/", short), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    write_archive(pages, os.path.join(scratch, "warc"))
    read = read_archive(spark, os.path.join(scratch, "warc"))
    found = {r.id: r for r in read.withColumn("record", record_bytes(F.col("header"), F.col("payload"), F.col("record_type"))).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert bytes(r.payload) == payload and r.digest == hashlib.sha256(payload).hexdigest()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(head.rpartition(b"Content-Length: ")[2]) == len(block) - 4
        assert block.endswith((payload if r.record_type == "response" else b"") + b"\r\n\r\n")
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {4: ("revisit", "2"), 8: ("revisit", "2")}


def test_records_have_the_fields_that_the_format_requires(spark, scratch):
    seen = dt.datetime(2024, 5, 6, 7, 8, 9)
    pages = spark.createDataFrame([(1, "u", "x" * 200, seen), (2, "v", "x" * 200, None)], "page_id long, url string, html string, seen timestamp")
    write_archive(pages, os.path.join(scratch, "warc"), date_col="seen", archived_at=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    dates = {1: "2024-05-06T07:08:09Z", 2: "2025-01-01T00:00:00Z"}
    for r in read_archive(spark, os.path.join(scratch, "warc"), with_payload=False).collect():
        fields = dict(line.split(": ", 1) for line in r.header.split("\r\n\r\n")[0].split("\r\n")[1:])
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= set(fields) and fields["WARC-Date"] == dates[r.id]
        assert r.payload_bytes == 200 and r.record_type == ["response", "revisit"][r.id - 1]


def test_long_texts_without_spaces_are_searched_quickly():
    """Made-up runs: one of letters, one of many dots, one like an embedded image."""
    for run in ("a" * 1_000_000, "ab12cd34." * 110_000, "eyJhbG" + "iJ9/" * 250_000, "-_" * 500_000, "AKIA" * 250_000):
        began = time.process_time()
        secret_spans(run)
        assert time.process_time() - began < 3


def test_longest_benchmark_matches(spark):
    item = words(25, 1)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short, item!"), (3, None), (4, "")], "item_id long, text string")
    texts = {
        1: " ".join(words(5, 7) + item[3:18] + words(5, 8)).upper(), 2: " ".join(item[:9]), 3: "a short-item here", 4: None, 5: "",
        6: " ".join(item + item[5:]), 7: " ".join(item[:9] + ["x"] + item[9:18]),
    }
    docs = documents(spark, *texts.items())
    found = docs.select("doc_id", match_column(F.col("text"), benchmark).alias("m")).select("doc_id", "m.*", words_hit(F.col("m.matches")).alias("hit"))
    rows = {r.doc_id: ([tuple(m) for m in r.matches], r.hit) for r in found.collect()}
    assert rows == {
        1: ([("1", 3, 5, 15)], 15), 2: ([], 0), 3: ([("2", 0, 1, 2)], 2), 4: ([], 0), 5: ([], 0),
        6: ([("1", 0, 0, 25), ("1", 5, 25, 20)], 45), 7: ([], 0),
    }
    left = without_matches(docs, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 7] and left.columns == docs.columns
    assert without_matches(docs, benchmark.limit(0)).count() == len(texts)


def test_secrets_are_confirmed_by_structure(spark):
    """All credentials here are made up for the test."""
    key = base64.b64encode(KEY).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"name": "HS256"}).encode()).decode().rstrip("=")
    cases = {
        "": [], "é Token: 'abcdefgh'": [("assign", 2, 18)], "token=short": [], "secret=token= abcdefghijk": [],
        "AKIA" + "A1" * 6: [("access", 0, 16)], "AKIA" + "A1" * 5: [], "x " + "0a" * 16: [("hex", 2, 34)], "0A" * 32: [],
        f"k {key}": [("private_key", 2, 2 + len(key))], f"k {key[:-8]}": [],
        KEY.hex().upper(): [("private_key", 0, 2 * len(KEY)), ("hex", 20, 53)], f"{header}.e30.c2ln": [("signed_token", 0, len(header) + 9)], f"{other}.e30.c2ln": [],
    }
    for text, spans in cases.items():
        assert secret_spans(text) == spans, text
    docs = documents(spark, *enumerate([None, *cases]))
    found = docs.select("doc_id", secrets_column(F.col("text")).alias("spans")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[], *cases.values()]


@pytest.mark.parametrize("n_bytes", [46, 47, 48, 138, 139, 140])
def test_keys_of_several_lines_are_found_however_they_are_embedded(n_bytes):
    """All keys here are made up for the test; their sizes give each length of padding."""
    head = bytes([0x02, 1, 0, 0x30, 5, 0x06, 3, 43, 101, 112])
    outer = 3 if n_bytes > 129 else 2
    body = head + bytes([0x04, n_bytes - outer - len(head) - 2, *range(n_bytes - outer - len(head) - 2)])
    key = bytes([0x30, *([0x81] if outer == 3 else []), len(body)]) + body
    assert len(key) == n_bytes
    digits = base64.b64encode(key).decode()
    for width in (64, 44):
        lines = [digits[i : i + width] for i in range(0, len(digits), width)]
        pem = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
        for text in ("\n".join(pem), "\r\n".join(pem), "key: |\n    " + "\n    ".join(pem), json.dumps({"key": "\n".join(pem) + "\n"}),
                     json.dumps(json.dumps("\r\n".join(pem))), "\n".join([*lines, "and", "more"]), "\n".join([*lines, "more"]), "\n".join([*lines, "some", "words"]), "\n".join(pem + pem)):
            found = [(start, end) for kind, start, end in secret_spans(text) if kind == "private_key"]
            assert [text[s:e][: len(lines[0])] for s, e in found] == [lines[0]] * (2 if text.count("BEGIN") == 2 else 1), text
            assert all(text[s:e].endswith(lines[-1]) for s, e in found)
        broken = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines[:-1], "-----END PRIVATE KEY-----"])
        assert not [s for s in secret_spans(broken) if s[0] == "private_key"]


def test_toxic_words_are_learned_with_their_misspellings(spark):
    """Insults and sentences are made up for the test."""
    insults = ["blorgface", "snivelwart", "grubbleton"]
    rows = []
    for i in range(600):
        text = words(40, i)
        if i % 4 == 0:
            text[7], text[21] = insults[i % 3], insults[i % 2]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, toxic int")
    learned = labelled.filter("doc_id < 450 or doc_id = 999")
    model = fit(learned.drop("toxic"), learned.drop("text"))
    held = labelled.filter("doc_id >= 450 and doc_id < 999")
    scored = held.select("toxic", score_column(spark, model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    misspelled = " ".join(words(30, 9999) + ["blorgfase", "snivelwarrt"])
    assert model.score(misspelled) > 0.5 > model.score(" ".join(words(30, 9999)))
    assert 0 <= model.score(None) <= 1 and len(features("x " * 1_200_000)) > 1_000_000
    assert fit(labelled.limit(0), labelled).score("anything") == 0.5
