"""Score texts by a class-based language model learned from the corpus.

Exchange clustering puts words into classes so that the class of a word tells as
much as possible about the class of the next. A word's probability is that of
its class after the class before it, times that of the word within its class.

The most frequent words are clustered one by one; all others, and words never
seen before, share the class of their ending. So the clustering works on a table
of fixed size, counted anew over all text in every round, while the words of a
class are counted over the whole corpus, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import chunks, flat
from dayloom.llm.corpus import documents, written

ENDING_BITS = 14
ENDINGS = 1 << ENDING_BITS
WORDS = (1 << 15) - ENDINGS - 1  # clustered one by one; with endings and text end, 2**15 symbols
SYMBOLS = 1 + WORDS + ENDINGS
CLASSES = 64       # besides the text end, which is class 0
ROUNDS = 10
RUN = 1 << 20      # neighbours counted at once
BLOCK = 32         # symbols whose counts travel together
SMOOTHING = 0.5    # added to each count of two classes in a row
END = np.uint64(0)  # stands for the end of a text among word keys
DISCOUNT = 0.1, 0.9  # least and greatest share of one occurrence kept for unseen words
FOLDS, HELD_OUT = 5, 1


def token_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text, in lower case, with END after the last; null counts as empty.

    The low bits of a key are those of the word's last three bytes, so that a
    key tells the word's ending.
    """
    found = flat.words(column, lower=True)
    tail = np.zeros(len(found.code), np.uint64)
    for back in (1, 2, 3):
        at = found.end - back
        byte = np.where(at >= found.start, found.data[np.maximum(at, 0)], 0) if len(at) else at
        tail = tail * np.uint64(257) + byte.astype(np.uint64)
    ending = flat.mix(tail) >> np.uint64(64 - ENDING_BITS)
    keys = (found.code << np.uint64(ENDING_BITS)) | ending
    return np.insert(keys, found.first[1:], END), found.first + np.arange(len(found.first))


def _tokens(part: pa.RecordBatch) -> chunks.Keyed:
    keys, first = token_keys(part.column("text"))
    learned = ~np.repeat(part.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
    return chunks.Keyed({name: part.column(name) for name in ("doc_id", "held_out")},
                        keys, learned.astype(np.int64), first)


def symbols(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Symbol of each key: 0 for END, 1 and up for ``words`` (sorted keys), then the endings."""
    ending = (keys & np.uint64(ENDINGS - 1)).astype(np.int64)
    place = np.searchsorted(words, keys)
    known = place < len(words)
    known[known] = words[place[known]] == keys[known]
    return np.where(keys == END, 0, np.where(known, place + 1, 1 + WORDS + ending))


def _symbol_texts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Write each text as 16-bit symbols that begin and end with END."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                keys, first = token_keys(part.column("text"))
                found = np.concatenate([[0], symbols(keys, words)]).astype("<u2")
                yield pa.RecordBatch.from_pydict({"symbols": pa.array(
                    [found[a:b + 1].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    return written(docs.select("text").mapInArrow(run, "symbols binary"), "symbols")


def neighbour_counts(texts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each symbol follows, and is followed by, each class: (SYMBOLS, 2, number of classes).

    Each task fills one table for all its texts. There are as many tasks as
    cores, since every further one would add a table to the sum.
    """
    width = 2 * (CLASSES + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SYMBOLS * width, np.int64)
        for batch in batches:
            joined = np.frombuffer(b"".join(batch.column("symbols").to_pylist()), "<u2")
            for begin in range(0, len(joined) - 1, RUN):
                found = joined[begin:begin + RUN + 1].astype(np.int64)
                before, after = found[:-1], found[1:]
                apart = (before != 0) | (after != 0)  # else between two texts
                before, after = before[apart], after[apart]
                for at in (after * width + classes[before], before * width + CLASSES + 1 + classes[after]):
                    table += np.bincount(at, minlength=len(table))
        blocks = table.reshape(-1, BLOCK * width)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()), "counts": pa.array(
            [blocks[i].tobytes() for i in used], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in rows.column("counts").to_pylist())
        return pa.table({"block": rows.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    parts = (texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema))
    table = np.zeros((SYMBOLS // BLOCK, BLOCK * width), np.int64)
    for row in parts.toLocalIterator():
        table[row.block] = np.frombuffer(row.counts, np.int64)
    return table.reshape(SYMBOLS, 2, CLASSES + 1)


def class_pairs(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class is followed by each other one."""
    pairs = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(pairs, classes, counts[:, 1])
    return pairs


def exchanged(counts: np.ndarray, classes: np.ndarray, movable: np.ndarray) -> np.ndarray:
    """Move each movable symbol to the class in which its neighbours are most likely."""
    pairs = class_pairs(counts, classes) + SMOOTHING
    size = np.log(pairs.sum(axis=1))
    gain = counts[:, 0] @ (np.log(pairs) - size) + counts[:, 1] @ (np.log(pairs) - size[:, None]).T
    best = np.argmax(gain[:, 1:], axis=1) + 1
    return np.where(movable & counts.any(axis=(1, 2)), best, classes)


def clustered(texts: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each symbol, and how often classes follow each other, after some rounds of exchange.

    Half of the symbols move in each round, so that neighbours don't trade places for ever.
    """
    classes = np.arange(SYMBOLS) % CLASSES + 1
    classes[0] = 0
    draw = np.random.default_rng(0)
    for _ in range(rounds):
        movable = draw.random(SYMBOLS) < 0.5
        movable[0] = False
        classes = exchanged(neighbour_counts(texts, classes), classes, movable)
    return classes, class_pairs(neighbour_counts(texts, classes), classes)


class Model(NamedTuple):
    """What scoring needs besides the counts of words."""

    words: np.ndarray       # sorted keys of the words clustered one by one
    classes: np.ndarray     # class of each symbol
    follows: np.ndarray     # log10 probability of a class after another
    size: np.ndarray        # tokens of each class
    unseen: np.ndarray      # log10 probability of an unseen word within its class
    discount: float
    tokens: int             # learned tokens and distinct ones, all classes together
    distinct: int


def learned(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> Model:
    """The class model of all texts of ``docs``, whose tokens have the ``counts`` (``key``, ``n``)."""
    seen = counts.where("n > 0")
    top = seen.where(F.col("key") != int(END)).orderBy(F.desc("n"), "key").limit(WORDS).collect()
    top = sorted((np.uint64(r.key % (1 << 64)), r.n) for r in top)
    words, often = np.array([k for k, _ in top], np.uint64), np.array([n for _, n in top], np.int64)
    endings = seen.groupBy(F.col("key").bitwiseAND(ENDINGS - 1).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice"), F.sum(F.when(F.col("key") == int(END), F.col("n"))).alias("ends")
    ).collect()
    ends = sum(r.ends or 0 for r in endings)
    tokens, distinct = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
    for r in endings:
        tokens[1 + WORDS + r.ending], distinct[1 + WORDS + r.ending] = r.n, r.distinct
    tokens[1 + WORDS] -= ends  # END has the key 0, so it was counted with the first ending
    distinct[1 + WORDS] -= ends > 0
    own = 1 + WORDS + (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    np.subtract.at(tokens, own, often)
    np.subtract.at(distinct, own, 1)
    tokens[0], distinct[0] = ends, ends > 0
    tokens[1:1 + len(words)], distinct[1:1 + len(words)] = often, 1
    once, twice = (sum(r[x] for r in endings) for x in ("once", "twice"))
    discount = float(np.clip(once / max(once + 2 * twice, 1), *DISCOUNT))

    classes, pairs = clustered(_symbol_texts(docs, words), rounds)
    size, kinds = np.bincount(classes, tokens), np.bincount(classes, distinct)
    pairs = pairs + SMOOTHING
    with np.errstate(divide="ignore"):  # a text end is never unseen
        unseen = np.log10(np.where(size > 0, discount * kinds / np.maximum(size, 1), 1.0) * (np.arange(len(size)) > 0))
    return Model(words, classes, np.log10(pairs / pairs.sum(axis=1, keepdims=True)), size, unseen,
                 discount, int(tokens.sum()), int(distinct.sum()))


def _scores(own: pa.Table, found: pa.Table, model: Model) -> pa.Table:
    places, first = chunks.unpacked_places(own.column("places"))
    keys = found.column("key").to_numpy().view(np.uint64)
    often = pc.fill_null(found.column("n"), 0).to_numpy()
    group = model.classes[symbols(keys, model.words)]
    within = np.where(group > 0, np.log10(np.maximum(often - model.discount, 1e-9)
                                          / np.maximum(model.size[group], 1)), 0.0)
    within = np.where((often > 0) | (group == 0), within, model.unseen[group])
    base = np.log10((often + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
    now = group[places]
    before = np.concatenate([[0], now[:-1]])  # a text starts after the end of another
    score = within[places] + model.follows[before, now]
    total = lambda values: np.add.reduceat(values, first[:-1])
    return own.select(["doc_id", "held_out"]).append_column(
        "n_tokens", pa.array(np.diff(first))).append_column(
        "n_known", pa.array(total((often > 0)[places].astype(np.int64)))).append_column(
        "train_tokens", pa.array(np.full(own.num_rows, model.tokens))).append_column(
        "base_score", pa.array(total(base[places]))).append_column("score", pa.array(total(score)))


def scored(docs: DataFrame, held_out: str = f"crc32(cast(doc_id as string)) % {FOLDS} = {HELD_OUT}",
           rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of each text of ``docs`` under the class model of those not held out.

    Tokens are lower-case words parted by white space, and one text end, so that
    null and empty texts have one token. ``base_score`` is the score by counts of
    single words. Documents without an id are learned from. Repeated rows count
    and are scored each for itself; an empty table gives no rows; other columns
    of ``docs`` are ignored. With nothing to learn from, all words are unseen.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                      F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    encoded = chunks.encoded(own, _tokens, "doc_id long, held_out boolean", "tokens")
    counts = written(chunks.key_totals(encoded), "token-counts")
    model = learned(own.where(~F.col("held_out")), counts, rounds)
    return chunks.looked_up(encoded, counts, lambda rows, found: _scores(rows, found, model),
                            "doc_id long, held_out boolean, n_tokens long, n_known long, "
                            "train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a fifth of them is held out from learning."""
    return scored(documents(spark, tables_dir))
