"""Find credentials in texts by form and by randomness.

Assignments, access keys and long hexadecimal strings are found by pattern.
Other tokens of key-like characters are compared with ordinary text: how much
likelier is a token as a random string in the encoding its characters suggest
than as words with the letter pairs of the whole corpus? Tokens of like length
are judged together: the Benjamini-Hochberg rule sets which are secrets, so that
a given share of them at most is ordinary text. Patterned tokens are no secrets;
they fail chi-squared uniformity of the alphabet, runs above and below its
middle, or correlation of neighbouring characters. Everything runs in DataFrame
operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.corpus import apart, documents, written

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Runs of at least the required length; shorter runs can't hold a longer one.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
MIN_VALUE = 6

TOKEN = "[A-Za-z0-9+/_-]{20,}"
MIN_BITS = 96            # shorter tokens give the tests too little to tell
FALSE_RATE = 0.05        # share of the tokens called secrets that may be ordinary text
PATTERNED = 1e-4         # random tokens look less random than this once in 10,000 times
WORST_BIN = 200          # p-values are kept as tenths of their negative decimal logarithm
DIGITS = "0123456789"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from narrow to wide: name, form, alphabet.
ENCODINGS = [
    ("hex", "^[0-9A-Fa-f]+$", DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+$", CAPITALS + "234567"),
    ("lower36", "^[a-z0-9]+$", DIGITS + CAPITALS.lower()),
    ("upper36", "^[A-Z0-9]+$", DIGITS + CAPITALS),
    ("base62", "^[A-Za-z0-9]+$", DIGITS + CAPITALS + CAPITALS.lower()),
    ("base64", "", CAPITALS + CAPITALS.lower() + DIGITS + "+/"),
]
# Symbols of ordinary text: 0 for a word's edge, 1 to 26 for letters of either case, 27 for digits.
SYMBOLS = 28
UNSEEN = 0.1             # share of a symbol's successors that is spread over all symbols
SEPARATOR_BITS = 2.0     # one of four
DIGIT_BITS = math.log2(10)
NAME_BITS = 10.0         # names and abbreviations are less usual than their letter pairs tell
CASE_BITS = {"first": 1.0, "same": math.log2(8 / 7), "changed": 3.0}
# Counted with the corpus, so that a handful of texts has ordinary words to compare with.
COMMON_WORDS = """
the of and to in is for that with as are this be from or by not on it at which have an was can all may
will when each more other than used one file data time text work name value system user number first
people into between because through under about where should could would these their there what after
before without version license software package project general public source build test index install
library request server client config update release download documentation support development
information management community""".split()
SECRETS = "_secrets"
REPLACEMENT = "[secret]"
SPANS = "array<struct<begin:int,kind:int,end:int>>"
RUN = 128                # matches of a text whose places are added up together
TOKENS = "array<struct<begin:int,end:int,size:int,bin:int>>"


def named(column: Column, use) -> Column:
    """``use`` of an intermediate result that is computed once; a one-element array names it."""
    return F.element_at(F.transform(F.array(column), use), 1)


def located(pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches in ``text``: begin, end (code points) and a group's value."""
    text, form = F.col("text"), F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, form, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, form, F.lit(group)).alias("value"))
    kind = "array<struct<begin:int,end:int,value:string>>"

    def add(state: Column, part: Column) -> Column:
        begin = state.place + F.length(part.gap)
        end = begin + F.length(part.match)
        return F.struct(end.alias("place"), F.concat(state.found, F.array(F.struct(
            begin.alias("begin"), end.alias("end"), part.value.alias("value")))).alias("found"))

    start = lambda of: F.struct(F.lit(0).alias("place"), F.array().cast(of).alias("found"))

    def runs(found: Column) -> Column:
        """Places within runs of RUN matches, counted from each run's own start."""
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(RUN)),
                           lambda at: F.aggregate(F.slice(found, at, RUN), start(kind), add))

    def shifted(run: Column) -> Column:
        return F.transform(run.found, lambda m: F.struct(
            (m.begin + run.before).alias("begin"), (m.end + run.before).alias("end"), m.value.alias("value")))

    # Adding to an array copies it, so matches are added to short runs, and runs to a short list.
    listed = F.aggregate(named(F.filter(parts, lambda p: p.match.isNotNull()), runs),
                         start(f"array<struct<before:int,found:{kind}>>"),
                         lambda state, run: F.struct((state.place + run.place).alias("place"), F.concat(
                             state.found, F.array(F.struct(state.place.alias("before"), run.found.alias("found")))).alias("found")),
                         lambda state: state.found)
    return F.when(text.rlike(pattern), F.flatten(F.transform(listed, shifted))).otherwise(F.array().cast(kind))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (z >= 0)."""
    t = 1 / (1 + 0.3275911 * z / math.sqrt(2))
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-z * z / 2) / 2


def symbols(value: Column) -> Column:
    """Symbols of a string's characters."""
    return F.transform(F.split(value, ""), lambda c: F.when(c.between("0", "9"), SYMBOLS - 1).otherwise(
        F.instr(F.lit(CAPITALS), F.upper(c))))


def ordinary_text(docs: DataFrame) -> list[float]:
    """Bits that each symbol costs after each other one in the words of ``docs``.

    Runs of 20 characters or more may be keys and are left out. The counts have
    784 rows at any corpus size.
    """
    words = docs.select(F.explode(F.split("text", "[^A-Za-z0-9]+")).alias("word")).where(
        F.length("word").between(1, 19))
    edge = F.array(F.lit(0))
    coded = words.groupBy("word").count().select(
        "count", F.concat(edge, symbols(F.col("word")), edge).alias("s"))
    pairs = coded.select("count", F.explode(F.arrays_zip(F.slice("s", F.lit(1), F.size("s") - 1).alias("a"),
                                                         F.slice("s", F.lit(2), F.size("s") - 1).alias("b"))).alias("p"))
    seen = [[0] * SYMBOLS for _ in range(SYMBOLS)]
    for r in pairs.groupBy("p.a", "p.b").agg(F.sum("count").alias("n")).collect():
        seen[r.a][r.b] = r.n
    for word in COMMON_WORDS:
        places = [0, *(ord(c) - ord("a") + 1 for c in word), 0]
        for a, b in zip(places, places[1:]):
            seen[a][b] += 1
    seen[0][0] = sum(seen[0]) // 8  # separators in a row
    return [-math.log2((1 - UNSEEN) * n / max(sum(row), 1) + UNSEEN / SYMBOLS) for row in seen for n in row]


def secret_bin(value: Column, costs: list[float]) -> Column:
    """How unlikely ordinary text is to look as random as a token does, as a p-value bin.

    Ordinary text is ``x`` times likelier as a random string than as words with a
    probability of ``1 / x`` at most, whatever its length.
    """
    encoded = F.translate(value, "-_", "+/")
    name = F.lit(ENCODINGS[-1][2])
    for _, form, alphabet in reversed(ENCODINGS[:-1]):
        name = F.when(encoded.rlike(form), alphabet).otherwise(name)
    plain = F.when(encoded.rlike(ENCODINGS[0][1]), F.lower(encoded)).otherwise(encoded)

    def tests(x: Column) -> Column:
        """Probability that a random string departs as much from uniformity."""
        size, width = F.size(x.codes).cast("double"), F.length(x.alphabet).cast("double")
        counts = F.transform(F.array_distinct(x.codes), lambda c: F.size(F.filter(x.codes, lambda y: y == c)))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        freedom = width - 1
        chi = (F.pow((squares * width / size - size) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) \
            / F.sqrt(2 / (9 * freedom))
        pairs = F.arrays_zip(F.slice(x.codes, F.lit(1), F.size(x.codes) - 1).alias("a"),
                             F.slice(x.codes, F.lit(2), F.size(x.codes) - 1).alias("b"))
        high = F.size(F.filter(x.codes, lambda c: c * 2 > width)).cast("double")
        low = size - high
        runs = 1 + F.size(F.filter(pairs, lambda p: (p.a * 2 > width) != (p.b * 2 > width)))
        expected = 1 + 2 * high * low / size
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (size - 1), F.lit(1e-9)))
        mean = F.aggregate(x.codes, F.lit(0.0), lambda a, c: a + c) / size
        square = F.aggregate(x.codes, F.lit(0.0), lambda a, c: a + (c - mean) * (c - mean))
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p.a - mean) * (p.b - mean))
        correlation = serial / F.greatest(square, F.lit(1e-9)) * F.sqrt(size)
        one_letter = (high == 0) | (low == 0)
        return 3 * F.least(upper_tail(F.greatest(chi, F.lit(0.0))),
                           F.when(one_letter, 0.0).otherwise(2 * upper_tail(F.abs(runs - expected) / spread)),
                           2 * upper_tail(F.abs(correlation)))

    # A literal array, so that a cost is found by its place.
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in costs)), ",").cast("array<double>")

    def bits(x: Column) -> Column:
        """Bits by which a token is shorter as a random string than as ordinary text."""
        capital = F.transform(F.split(value, ""), lambda c: c.between("A", "Z"))
        after = F.arrays_zip(F.concat(F.array(F.lit(0)), x.symbols).alias("a"),
                             F.concat(x.symbols, F.array(F.lit(0))).alias("b"),
                             F.concat(F.array(F.lit(False)), capital).alias("was"),
                             F.concat(capital, F.array(F.lit(False))).alias("now"))
        letter = lambda s: s.between(1, SYMBOLS - 2)
        own = lambda p: F.when(p.b == SYMBOLS - 1, DIGIT_BITS).when(p.b == 0, SEPARATOR_BITS).when(
            ~letter(p.a), CASE_BITS["first"]).when(p.was == p.now, CASE_BITS["same"]).otherwise(CASE_BITS["changed"])
        words = F.aggregate(after, F.lit(0.0), lambda a, p: a + F.get(x.costs, p.a * SYMBOLS + p.b) + own(p))
        # The last step only ends the token; no separator is chosen there.
        return words - SEPARATOR_BITS - NAME_BITS - F.length(value) * F.log2(F.length(x.alphabet))

    codes = lambda x: F.transform(F.split(x.plain, ""), lambda c: F.instr(x.alphabet, c))
    random = lambda x: named(F.struct(codes(x).alias("codes"), x.alphabet.alias("alphabet")), tests)
    tenths = lambda x: F.floor(F.greatest(F.least(bits(x) * 10 * math.log10(2), F.lit(WORST_BIN)), F.lit(0)))
    return named(F.struct(plain.alias("plain"), name.alias("alphabet"), symbols(value).alias("symbols"),
                          table.alias("costs")),
                 lambda x: F.when(random(x) >= PATTERNED, tenths(x)).otherwise(0).cast("int"))


def scanned(docs: DataFrame) -> DataFrame:
    """Add ``_found`` (spans by pattern) and ``_tokens`` (tested tokens) to every row.

    The words of all rows are counted first, in a pass of their own.
    """
    costs = ordinary_text(docs)
    spans = lambda found, kind: F.transform(found, lambda m: F.struct(
        m.begin.alias("begin"), F.lit(kind).alias("kind"), m.end.alias("end")))
    assigned = F.filter(located(ASSIGN, 2), lambda m: F.length(m.value) >= MIN_VALUE)
    keys = F.array_sort(F.concat(spans(assigned, 0), spans(located(ACCESS), 1), spans(located(HEX), 2)))
    mixed = lambda m: m.value.rlike("[0-9]") & m.value.rlike("[A-Za-z]") & (
        F.length(m.value) * F.when(m.value.rlike(ENCODINGS[0][1]), 4).when(
            m.value.rlike(ENCODINGS[1][1]), 5).otherwise(6) >= MIN_BITS)
    tokens = F.transform(F.filter(located(TOKEN), mixed), lambda m: F.struct(
        m.begin.alias("begin"), m.end.alias("end"),
        F.floor(F.log2(F.length(m.value))).cast("int").alias("size"), secret_bin(m.value, costs).alias("bin")))
    return (docs.withColumn("_found", F.coalesce(keys, F.array().cast(SPANS)))
            .withColumn("_tokens", F.coalesce(tokens, F.array().cast(TOKENS))))


def ordinary_bins(found: DataFrame) -> dict[int, int]:
    """For each length class, the last bin of ordinary text; a class without secrets has none.

    The counts per class and bin have at most a few thousand rows at any corpus size.
    """
    counts = found.select(F.explode("_tokens").alias("t")).groupBy("t.size", "t.bin").count().collect()
    limits = {}
    for size in {r.size for r in counts}:
        own = {r.bin: r["count"] for r in counts if r.size == size}
        total, worse = sum(own.values()), 0
        for place in sorted(own, reverse=True):
            worse += own[place]
            if 10 ** (-place / 10) <= FALSE_RATE * worse / total:
                limits[size] = place - 1
    return limits


def with_secrets(found: DataFrame, limits: dict[int, int]) -> DataFrame:
    """Turn the scan's columns into ``_secrets``: all spans by begin, then kind.

    A random token that overlaps a span found by pattern adds nothing and is left out.
    """
    ordinary_to = lambda t: F.coalesce(
        *[F.when(t.size == size, place) for size, place in limits.items()], F.lit(WORST_BIN))
    free = lambda t: ~F.exists("_found", lambda s: (s.begin < t.end) & (t.begin < s.end))
    random = F.transform(F.filter("_tokens", lambda t: (t.bin > ordinary_to(t)) & free(t)), lambda t: F.struct(
        t.begin.alias("begin"), F.lit(3).alias("kind"), t.end.alias("end")))
    return found.withColumn(SECRETS, F.array_sort(F.concat("_found", random))).drop("_tokens")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and other columns stay.

    Columns may have any names. A null text stays null, and an empty table stays empty.
    """
    given = apart(docs)
    found = scanned(given)
    spans = with_secrets(found, ordinary_bins(found)).withColumn("_apart", F.aggregate(
        SECRETS, F.array().cast("array<struct<begin:int,end:int>>"),
        lambda a, s: F.when(F.coalesce(F.get(F.slice(a, -1, 1), F.lit(0)).end > s.begin, F.lit(False)),
                            F.concat(F.slice(a, F.lit(1), F.size(a) - 1), F.array(F.struct(
                                F.element_at(a, -1).begin.alias("begin"),
                                F.greatest(F.element_at(a, -1).end, s.end).alias("end")))))
        .otherwise(F.concat(a, F.array(F.struct(s.begin.alias("begin"), s.end.alias("end")))))))
    ends = F.concat(F.array(F.lit(0)), F.col("_apart.end"))
    begins = F.concat(F.col("_apart.begin"), F.array(F.length("text")))
    kept = F.zip_with(ends, begins, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    text = F.when(F.size("_apart") > 0, F.array_join(kept, REPLACEMENT)).otherwise(F.col("text"))
    return spans.select([text.alias(c) if c == "text" else c for c in given.columns]).toDF(*docs.columns)


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s.begin, s.end)), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; null and empty texts have none."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = written(scanned(docs).drop("text"), "secret-candidates")
    count = lambda kind: F.size(F.filter("_found", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return with_secrets(found, ordinary_bins(found)).select(
        "doc_id", count(0), count(1), count(2), F.sha2(span_list("_found"), 256).alias("base_sha256"),
        span_list(SECRETS).alias("spans"))
