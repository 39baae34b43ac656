"""Secret spans against plain pattern search. All credentials here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from dayloom.llm import secret_scan


def plain_spans(text: str | None) -> list[tuple]:
    text, found = text or "", []
    for m in re.finditer(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(found)


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    digest = lambda: hashlib.sha1(str(draw.random()).encode()).hexdigest()
    key = base64.b64encode(draw.randbytes(48)).decode().replace("=", "")
    return [None, "", "token", "password=token = abcdefgh", 'é😀 API_KEY: "abc.def" x', "Secret=12345",
            f"token = \"{digest()}\" and {digest()}", "AKIA" + "Q7" * 9 + " AKIAAKIA" + "B" * 12,
            f"key {key} end", f"see aaaaaaaaaaaa1aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa {digest()}passwd:'{key}'",
            "ſecret=abcdefg toKen=abcdefg", f"{'a1' * 30}\n{digest()[:23]} g{digest()[:24]}"]


def test_spans_equal_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "token=abcdef", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = secret_scan.scanned(docs)
    marked = secret_scan.with_secrets(found, secret_scan.ordinary_bins(found)).collect()
    assert len(marked) == len(rows)
    for r in marked:
        assert [tuple(s) for s in r._found] == plain_spans(r.text), r.text
        assert set(r._found) <= set(r._secrets)
    random_kind = {r.doc_id: [s for s in r._secrets if s.kind == 3] for r in marked}
    assert len(random_kind[8]) == 1 and not random_kind[2]


def test_repetitive_tokens_are_ordinary(spark):
    draw = random.Random(12)
    secrets = [base64.b64encode(draw.randbytes(36)).decode() for _ in range(50)]
    plain = ["zbq1" * 12, "item-0001-item-0002-item-0003-item-0004-item-0005", "x9" * 24]
    docs = spark.createDataFrame(list(enumerate(secrets + plain * 10)), "doc_id long, text string")
    found = secret_scan.scanned(docs)
    marked = secret_scan.with_secrets(found, secret_scan.ordinary_bins(found)).collect()
    hit = {r.doc_id for r in marked if r._secrets}
    assert len(hit & set(range(50))) >= 44 and not hit - set(range(50))


def test_random_keys_of_every_alphabet_are_found(spark):
    draw = random.Random(13)
    words = ["archive", "report", "monthly", "license", "clause", "open", "source", "index", "version"]
    plain = ["-".join(draw.choices(words, k=7)) + f"-{draw.randrange(10)}" for _ in range(600)]
    keys = {name: ["".join(draw.choices(alphabet, k=64)) for _ in range(40)]
            for name, _, alphabet in secret_scan.ENCODINGS}
    rows = [("plain", t) for t in plain] + [(name, k) for name, own in keys.items() for k in own]
    found = secret_scan.scanned(spark.createDataFrame(rows, "kind string, text string"))
    marked = secret_scan.with_secrets(found, secret_scan.ordinary_bins(found)).collect()
    hits = {name: sum(bool(r._secrets) for r in marked if r.kind == name) for name in ["plain", *keys]}
    assert hits.pop("plain") <= 12 and min(hits.values()) >= 36, hits
    assert {"lower36", "upper36"} <= set(hits)


def test_ordinary_tokens_stay_in_texts(spark, data_root):
    names = ["org/licenses/BSD-3-Clause", "BSD-3-Clause-Open-MPI", "docs/release-notes-2024", "com/project/pull/185",
             "org/3/library/functions", "Terminal256Formatter", "update_requirements39", "python3-setuptools-common"]
    key = base64.b64encode(random.Random(14).randbytes(24)).decode()
    texts = [f"see {name} for more" for name in names] + [f"key {key} end"]
    corpus = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(corpus)
    clean = secret_scan.redacted(docs).where("doc_id < 1000")
    assert [r.text for r in clean.orderBy("doc_id").collect()] == texts[:-1] + ["key [secret] end"]


def test_redaction_keeps_rows_and_other_text(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up_texts())],
                                 "doc_id long, text string, kind string")
    clean = secret_scan.redacted(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert len(texts) == docs.count() and texts[0] is None
    assert texts[4] == "é😀 [secret]\" x" and texts[5] == "Secret=12345"
    assert not any(plain_spans(t) for t in texts.values())


def test_empty_table(spark):
    assert secret_scan.redacted(spark.createDataFrame([], "doc_id long, text string")).count() == 0
