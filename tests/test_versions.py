"""Versions and conditions against the reference implementation of PEP 440."""

from __future__ import annotations

import random

from packaging.specifiers import InvalidSpecifier, SpecifierSet
from packaging.version import InvalidVersion, Version
from pyspark.sql import functions as F

from dayloom.functions.versions import _order, meets, parsed_version

ODD = ["1.0", "1", "1.0.0", "v1.0", " 1.0 ", "1.0a1", "1.0.b2", "1.0-rc", "1.0c3", "1.0preview4", "1.0.post1", "1.0-1", "1.0r",
       "1.0.dev2", "1.0a1.dev3", "1.0.post2.dev1", "1!0.5", "1.0+local.1", "1.0+local.a", "1.0+1", "1.0+ABC_2", "01.02", "2026.3",
       "", "x", "1.0.", "1..0", "1.0+", "1.0 a", "1.0.*", "1.0-post-", "1.0beta-rc"]


def made_up_version(draw: random.Random) -> str:
    text = ".".join(str(draw.choice([0, 1, 2, 10])) for _ in range(draw.randint(1, 3)))
    text = draw.choice(["", "", "", "1!"]) + text + draw.choice(["", "", "", "a1", "b", "rc2"])
    return text + draw.choice(["", "", ".post1"]) + draw.choice(["", "", ".dev0", ".dev3"]) + draw.choice(["", "", "+l.2", "+5"])


def known(text):
    try:
        return Version(text)
    except InvalidVersion:
        return None


def test_order_of_versions(spark):
    draw = random.Random(1)
    texts = ODD + [made_up_version(draw) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("v", parsed_version(F.col("text")))
    assert {r.text for r in rows.where("v is null").collect()} == {t for t in texts if known(t) is None}
    ranked = rows.where("v is not null").withColumn("o", _order(F.col("v"))).orderBy("o").collect()
    versions = [known(r.text) for r in ranked]
    assert versions == sorted(versions)
    assert [a.o == b.o for a, b in zip(ranked, ranked[1:])] == [a == b for a, b in zip(versions, versions[1:])]


def test_conditions(spark):
    draw = random.Random(2)
    conditions = ["", " ", "==1.*", "!=1.0.*", "==1.0a1.*", "~=1", "~=1.0.*", ">1.0+l", "===1.0", "=== foo", "1.0", "=1.0", ">=", "(>=1)",
                  ">= 1.0 , <2", ">=1.0,,<2", "<1.0.*", "==1!1.*", "@ https://example.org/x.zip"]
    for _ in range(700):
        clause = draw.choice(["==", "!=", "<=", ">=", "<", ">", "~="]) + made_up_version(draw)
        conditions.append(clause + draw.choice(["", "", "", ".*", ",<2", ",!=1.0"]))
    pairs = [(draw.choice(ODD[:22]) if draw.random() < 0.2 else made_up_version(draw), c) for c in conditions for _ in range(3)]
    got = spark.createDataFrame(pairs, "v string, c string").select("v", "c", meets(F.col("v"), F.col("c")).alias("met")).collect()

    def expected(version, condition):
        try:
            return SpecifierSet(condition).contains(Version(version), prereleases=True)
        except InvalidSpecifier:
            return None

    assert [r for r in got if r.met != expected(r.v, r.c)] == []
