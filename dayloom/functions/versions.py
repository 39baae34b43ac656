"""Package versions and version conditions by PEP 440, as column expressions.

A version becomes a struct whose natural order is that of PEP 440, so versions
compare, sort and take part in ``max`` like any other column. Numbers beyond 18
digits are not read as versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of a version, as PEP 440 spells them; case and surrounding white space don't count.
_EPOCH, _RELEASE = r"(?:([0-9]{1,18})!)?", r"([0-9]{1,18}(?:\.[0-9]{1,18})*)"
_PRE = r"(?:[-_.]?(alpha|a|beta|b|preview|pre|c|rc)[-_.]?([0-9]{0,18}))?"
_POST = r"(?:-([0-9]{1,18})|[-_.]?(post|rev|r)[-_.]?([0-9]{0,18}))?"
_DEV = r"(?:[-_.]?(dev)[-_.]?([0-9]{0,18}))?"
_LOCAL = r"(?:\+([a-z0-9]+(?:[-_.][a-z0-9]+)*))?"
VERSION = rf"^v?{_EPOCH}{_RELEASE}{_PRE}{_POST}{_DEV}{_LOCAL}$"
CLAUSE = r"^(~=|===|==|!=|<=|>=|<|>)\s*(.*)$"

# Where a version stands among those of the same release: before all, a, b, rc, and the release itself.
_DEV_ONLY, _A, _B, _RC, _FINAL = range(5)


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def _number(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), F.lit(0))


def parsed_version(text: Column) -> Column:
    """A version as a struct that sorts by PEP 440; null if ``text`` is no valid version.

    Fields: epoch, release (without trailing zeros), pre, pre_n, post (-1
    without), dev (the greatest number without), local; and given, the numbers
    of the release as written, which follow the sort fields.
    """
    def build(clean: Column) -> Column:
        part = lambda i: F.regexp_extract(clean, VERSION, i)
        given = F.transform(F.split(part(2), r"\.", -1), lambda n: n.try_cast("bigint"))
        used = F.aggregate(F.transform(given, lambda n, i: F.when(n > 0, i + 1).otherwise(F.lit(0))),
                           F.lit(0), lambda a, b: F.greatest(a, b.cast("int")))
        has_post = (part(5) != "") | (part(6) != "")
        pre = (F.when(part(3).isin("a", "alpha"), _A).when(part(3).isin("b", "beta"), _B).when(part(3) != "", _RC)
               .when((part(8) != "") & ~has_post, _DEV_ONLY).otherwise(_FINAL))
        local = F.transform(F.filter(F.split(part(10), r"[-_.]", -1), lambda s: s != ""), lambda s: F.struct(
            F.coalesce(s.try_cast("bigint"), F.lit(-1)).alias("number"),
            F.when(s.rlike("^[0-9]+$"), "").otherwise(s).alias("text")))
        return F.when(clean.rlike(VERSION), F.struct(
            _number(part(1)).alias("epoch"), F.slice(given, F.lit(1), used).alias("release"),
            pre.alias("pre"), _number(part(4)).alias("pre_n"),
            F.when(has_post, _number(F.concat(part(5), part(7)))).otherwise(F.lit(-1)).alias("post"),
            F.when(part(8) != "", _number(part(9))).otherwise(F.lit((1 << 63) - 1)).alias("dev"),
            local.alias("local"), given.alias("given")))
    return _let(F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")), build)


def _order(v: Column, local: bool = True) -> Column:
    """What decides between versions; without ``local`` only the public part."""
    fields = [v[name] for name in ("epoch", "release", "pre", "pre_n", "post", "dev")]
    return F.struct(*fields, *([v["local"]] if local else []))


def _same_release(a: Column, b: Column) -> Column:
    return (a["epoch"] == b["epoch"]) & (a["release"] == b["release"])


def _starts_with(v: Column, epoch: Column, prefix: Column) -> Column:
    """Whether the release of ``v``, filled up with zeros, begins with ``prefix``."""
    filled = F.concat(v["given"], F.array_repeat(F.lit(0).cast("bigint"), F.size(prefix)))
    return (v["epoch"] == epoch) & (F.slice(filled, F.lit(1), F.size(prefix)) == prefix)


def _clause_holds(version: Column, text: Column, clause: Column) -> Column:
    operator = F.regexp_extract(clause, CLAUSE, 1)
    wanted = F.regexp_extract(clause, CLAUSE, 2)
    any_after = operator.isin("==", "!=") & wanted.endswith(".*")
    bare = F.when(any_after, F.substring_index(wanted, ".*", 1)).otherwise(wanted)

    def test(w: Column) -> Column:
        public, whole = _order(version, local=False), _order(version)
        is_pre = lambda v: (v["pre"] < _FINAL) | (v["dev"] < (1 << 63) - 1)
        equal = F.when(F.size(w["local"]) > 0, whole == _order(w)).otherwise(public == _order(w, local=False))
        begins = _starts_with(version, w["epoch"], w["given"])
        # A bound excludes what only decorates the same release, unless it is of that kind itself.
        below = (whole < _order(w)) & ~(~is_pre(w) & is_pre(version) & _same_release(version, w))
        above = ((whole > _order(w)) & ~((w["post"] < 0) & (version["post"] >= 0) & _same_release(version, w))
                 & (public != _order(w, local=False)))
        near = (public >= _order(w, local=False)) & _starts_with(
            version, w["epoch"], F.slice(w["given"], F.lit(1), F.greatest(F.size(w["given"]) - 1, F.lit(1))))
        plain = bare.rlike(r"^\s*[vV]?([0-9]+!)?[0-9]+(\.[0-9]+)*$")
        valid = (w.isNotNull() & (~any_after | plain) & (operator.isin("==", "!=") | (F.size(w["local"]) == 0))
                 & ((operator != "~=") | (F.size(w["given"]) > 1)))
        return F.when(valid, F.when(operator == "==", F.when(any_after, begins).otherwise(equal))
                      .when(operator == "!=", ~F.when(any_after, begins).otherwise(equal))
                      .when(operator == "<=", public <= _order(w, local=False))
                      .when(operator == ">=", public >= _order(w, local=False))
                      .when(operator == "<", below).when(operator == ">", above)
                      .when(operator == "~=", near))

    literal = F.when(wanted.rlike(r"^[^\s;)]+$"), F.lower(wanted) == F.lower(text))
    return F.when(operator == "===", literal).otherwise(_let(parsed_version(bare), test))


def meets(version: Column, condition: Column) -> Column:
    """Whether a version meets every comma-separated part of a condition, pre-releases admitted.

    Null when the version or any part isn't valid by PEP 440. An empty
    condition is always met.
    """
    def judge(v: Column) -> Column:
        parts = F.filter(F.transform(F.split(condition, ",", -1), lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")),
                         lambda c: c != "")
        results = F.transform(parts, lambda c: _clause_holds(v, version, c))
        return F.when(v.isNotNull() & ~F.exists(results, lambda r: r.isNull()), F.forall(results, lambda r: r))
    return _let(parsed_version(version), judge)
