"""Find passages of benchmark items in training documents through a positional index.

Every window of an item's words is a phrase query. The corpus says how often
each query word occurs; the postings (document, position) of each window's two
rarest words are shifted by their place in the window, which makes them lists
of starts, and the lists are intersected for each document. Both lists hold
the start of an exact match. Where they agree within ``SLOP`` words and most
words of the window stand around the start, there is a proximity match.
Everything runs in DataFrame operations, and a side is broadcast only when
Spark finds its written size under the session's limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.corpus import apart, benchmark, documents, written

WINDOW = 10    # words
SLOP = 2       # words by which a word may be displaced in a proximity match
NEAR = 0.8     # of a window's distinct words that stand in a proximity match

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCH = "_match"


def word_array(text: str | Column) -> Column:
    """Lower-case words (A-Z only) of letters, digits and non-ASCII characters; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def phrase_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of all items with the ids of the items that hold them."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"),
                         word_array("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase"))
    return windows.groupBy("phrase").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The two rarest words of each window in the corpus: ``window_id, word, shift, place, single``.

    Words that no document holds are passed over, and so are windows with too many of them for any match.
    """
    shifts = windows.select("window_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("shift", "word"))
    queried = written(shifts.select("word").distinct(), "query-words")
    frequency = (docs.select(F.explode(word_array("text")).alias("word"))
                 .join(queried, "word", "left_semi").groupBy("word").count())
    by_window = Window.partitionBy("window_id")
    ranked = shifts.join(frequency, "word").select(
        "*", F.row_number().over(by_window.orderBy("count", "shift")).alias("place"),
        F.size(F.collect_set("word").over(by_window)).alias("known"))
    distinct = windows.select("window_id", F.size(F.array_distinct("phrase")).alias("distinct"))
    return (ranked.where("place <= 2").join(distinct, "window_id").where(F.col("known") >= NEAR * F.col("distinct"))
            .select("window_id", "word", "shift", "place", (F.col("length") == 1).alias("single")))


def agreeing_starts(docs: DataFrame, rarest: DataFrame, slop: int = SLOP) -> DataFrame:
    """Intersect postings: ``doc_key, window_id, starts`` where the two rarest words agree within ``slop`` words.

    The rarest word fixes the start. A window of one word starts wherever it stands.
    """
    postings = docs.select("doc_key", F.posexplode(word_array("text")).alias("position", "word"))
    starts = lambda place: F.collect_list(F.when(F.col("place") == place, F.col("position") - F.col("shift")))
    lists = postings.join(rarest, "word").groupBy("doc_key", "window_id").agg(
        starts(1).alias("rarest"), starts(2).alias("second"), F.first("single").alias("single"))
    around = F.flatten(F.transform(F.sequence(F.lit(-slop), F.lit(slop)),
                                   lambda move: F.transform("second", lambda start: start + move)))
    agreed = F.when(F.col("single"), F.col("rarest")).otherwise(F.array_intersect("rarest", around))
    return lists.where(F.col("single") | ((F.size("rarest") > 0) & (F.size("second") > 0))).select(
        "doc_key", "window_id", agreed.alias("starts")).where(F.size("starts") > 0)


def with_matches(docs: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Add a struct ``_match`` (n_words, n_hit, items, near) to every row of ``docs``.

    ``n_hit`` counts the words inside occurrences of item windows and ``items``
    lists the items they come from. ``near`` lists the proximity matches that
    are no exact ones: the word where each starts, how many of the window's
    distinct words stand there, and the items. Null texts have no words; equal
    rows get equal matches; without items nothing matches.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_key"), "text")
    windows = written(phrase_windows(items, size).withColumn(
        "window_id", F.monotonically_increasing_id()), "phrase-windows")
    rarest = written(rarest_words(keyed, windows), "rarest-words")
    found = written(agreeing_starts(keyed, rarest, slop).join(windows, "window_id").groupBy("doc_key").agg(
        F.collect_list(F.struct("starts", "phrase", "items")).alias("candidates")), "phrase-starts")

    words = F.col("_words")
    same = lambda w, start: (start >= 0) & (
        F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(w.phrase)) == w.phrase)
    exact = F.filter(F.transform("candidates", lambda w: F.struct(
        F.filter(w.starts, lambda start: same(w, start)).alias("starts"), F.size(w.phrase).alias("length"),
        w["items"].alias("items"))), lambda w: F.size(w.starts) > 0)
    ordered = F.array_sort(F.flatten(F.transform("_exact", lambda w: F.transform(w.starts, lambda start: F.struct(
        start.alias("begin"), (start + w.length).alias("end"))))))
    hit = F.aggregate(ordered, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                      lambda a, c: F.struct(
                          F.greatest(a.end, c.end).alias("end"),
                          (a.total + F.greatest(c.end - F.greatest(a.end, c.begin), F.lit(0))).alias("total")),
                      lambda a: a.total)

    def agreeing(w: Column, start: Column) -> Column:
        first = F.greatest(start - slop, F.lit(0))
        return F.size(F.array_intersect(w.phrase, F.slice(words, first + 1, start + F.size(w.phrase) + slop - first)))

    near = F.flatten(F.transform("candidates", lambda w: F.filter(
        F.transform(F.filter(w.starts, lambda start: ~same(w, start)), lambda start: F.struct(
            F.greatest(start, F.lit(0)).alias("start"), agreeing(w, start).alias("words"), w["items"].alias("items"))),
        lambda m: m.words >= NEAR * F.size(F.array_distinct(w.phrase)))))
    none = F.array().cast(found.schema["candidates"].dataType)
    return (docs.withColumn("doc_key", key).join(found, "doc_key", "left")
            .withColumn("candidates", F.coalesce("candidates", none))
            .withColumn("_words", word_array("text")).withColumn("_exact", exact)
            .select(*docs.columns, F.struct(
                F.size("_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten("_exact.items"))).alias("items"),
                F.array_sort(near).alias("near")).alias(MATCH)))


def uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item, with all their columns.

    Columns may have any names. Null and empty texts hold no passage and stay,
    as do repeated rows; without items all rows stay.
    """
    clean = with_matches(apart(docs), items, slop=0).where(F.col(f"{MATCH}.n_hit") == 0).drop(MATCH)
    return clean.toDF(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words, matching benchmark items and proximity matches of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = with_matches(docs, benchmark(spark, tables_dir))
    items = F.col(f"{MATCH}.items")
    return found.select(
        "doc_id", f"{MATCH}.n_words", f"{MATCH}.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col(f"{MATCH}.n_hit") > 0).alias("contaminated"), f"{MATCH}.near")
