"""Group documents whose word shingles are nearly the same.

Two documents link when their shingle sets have a Jaccard similarity of
``SIMILAR`` percent or more. Shingles are hashed into groups. Sets that link
differ in at most ``d`` shingles, so with more than ``d`` groups they agree
wholly on one: sets that agree on a group become neighbours, and only sets
connected through neighbours can link. A passage that many texts share fills
some groups alike in all of them. Sets that link agree on more groups than they
need to, so each set leaves its most widely shared groups aside. Within each such neighbourhood the sets'
group counts are points of an R-tree. The sum of the smaller coordinates of two
points bounds the sets' overlap, and so does the sum against a tree node's
greatest coordinates; pairs that pass are compared shingle by shingle, unless
they are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm import exchange, flat
from dayloom.llm.components import components, spanning_links
from dayloom.llm.corpus import apart, documents, written

SHINGLE = 4
SIMILAR = 85              # percent of the union
SIGNATURE_BYTES = 5
COORDINATES = 64          # groups whose counts make a point
LEAF = 32                 # points in a leaf of the tree
NEIGHBOURHOOD = 2500      # sets compared in one task; larger ones are compared by pairs of blocks
PARTITIONS_PER_PART = 1
NEXT_CLASS = 1 << 31      # flag beside the number of spare groups
EDGES = "a long, b long"


class Shingles:
    """Distinct shingles of each text of a column, as codes sorted within each text."""

    def __init__(self, column: pa.Array, size: int = SHINGLE):
        words = flat.words(column, lower=True)
        room, counts = words.room(), words.counts
        whole = (counts > 0) & (counts < size)  # a short text is one shingle
        start = np.flatnonzero(room >= size)
        start = np.sort(np.concatenate([start, words.first[:-1][whole]]))
        end = np.minimum(start + size, words.first[words.row[start] + 1])
        code, row = flat.Rolling(words.code).code(start, end), words.row[start]
        order = np.lexsort((code, row))
        code, row = code[order], row[order]
        fresh = np.ones(len(code), bool)
        fresh[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
        self.code, self.row = code[fresh], row[fresh]
        self.size = np.bincount(self.row, minlength=len(column))
        self.first = np.concatenate([[0], np.cumsum(self.size)])
        sums = np.zeros(len(self.code) + 1, np.uint64)
        np.cumsum(flat.mix(self.code), out=sums[1:])
        # Equal sets have equal names; the empty set is 0.
        name = flat.mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.size.astype(np.uint64))
        self.name = np.where(self.size > 0, name, 0).astype(np.uint64).view(np.int64)


def size_classes(most: int, similar: int = SIMILAR) -> np.ndarray:
    """Least sizes of classes such that linked sets are in the same or in neighbouring classes."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(bounds[-1] * 100 // similar + 1)
    return np.array([*bounds, bounds[-1] * 100 // similar + 1, 1 << 62])


def signatures(sets: Shingles, similar: int = SIMILAR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, code, spare) of each set's shingle groups, for its size class and the next.

    Sets of one class meet in the next class's groups, sets of neighbouring
    classes in those of the larger. An empty group says little and is left out,
    unless the set has so few others that agreement on one isn't certain.
    A set that links with this one agrees on more than ``spare`` groups of the
    same class; those of the next class carry the flag ``NEXT_CLASS``.
    """
    bounds = size_classes(int(sets.size.max(initial=1)), similar)
    own = np.searchsorted(bounds, np.maximum(sets.size, 1), "right") - 1
    rows, codes, spares = [], [], []
    for step in (0, 1):
        level = own + step
        greatest = bounds[level] - 1 + np.where(bounds[level + 1] < 1 << 61, bounds[level + 1] - 1, 0)
        differ = (100 - similar) * greatest // (100 + similar)
        groups = np.where(sets.size > 0, differ + 1 + (differ > 0) + differ // 4, 0)
        first = np.concatenate([[0], np.cumsum(groups)])
        salt = flat.mix(level.astype(np.uint64) + np.uint64(1))
        hashed = flat.mix(sets.code ^ salt[sets.row])
        cell = first[sets.row] + (hashed % groups[sets.row].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(total, cell, flat.mix(hashed))
        filled[cell] = True
        row = np.repeat(np.arange(len(groups)), groups)
        over = np.bincount(row[filled], minlength=len(groups)) - differ
        certain = over > 0
        place = (np.arange(len(row)) - first[row]).astype(np.uint64)
        used = filled | ~certain[row]
        rows.append(row[used])
        codes.append(flat.mix(total + flat.mix(place + salt[row]))[used])
        spares.append(np.clip(over - 1, 0, NEXT_CLASS - 1)[row[used]] + step * NEXT_CLASS)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return row[order], np.concatenate(codes)[order], np.concatenate(spares)[order]


def shingle_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_key, doc_id, n_shingles, set_name`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                sets = Shingles(part.column("text"), size)
                yield pa.RecordBatch.from_pydict({
                    "doc_key": part.column("doc_key"), "doc_id": part.column("doc_id"),
                    "n_shingles": sets.size.astype(np.int64), "set_name": sets.name})

    return docs.mapInArrow(run, "doc_key long, doc_id long, n_shingles long, set_name long")


def neighbours(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Edges from each set to the least set that agrees with it on a group.

    Groups are ranked by how many sets share them. Linked sets agree on more
    groups than either can spare, so the rarest of these is left in both after
    each set has dropped as many of its most shared groups as it can spare.
    """
    parts = exchange.part_count(docs.sparkSession, PARTITIONS_PER_PART)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                sets = Shingles(part.column("text"), size)
                row, code, spare = signatures(sets, similar)
                once = np.zeros(len(sets.name), bool)  # copies within a slice say the same
                once[np.unique(sets.name, return_index=True)[1]] = True
                used = once[row]
                yield exchange.packed(sets.name, row[used], spare[used], code[used], parts, SIGNATURE_BYTES)

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        found = exchange.unpacked(table, SIGNATURE_BYTES)
        order = np.lexsort((found.owner, found.code))
        owner, spare, code = (column[order] for column in found)
        del found, order  # a part takes most of a task's memory
        fresh = np.append(True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1]))
        code, owner, spare = code[fresh], owner[fresh], spare[fresh]
        begin = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        sharing = np.diff(np.append(begin, len(code)))
        sharing = np.repeat(sharing, sharing)
        met = sharing > 1
        return pa.table({"set": owner[met], "group": code[met].astype(np.int64) * parts + key[0].as_py(),
                         "spare": spare[met], "sharing": sharing[met]})

    met = written(docs.select("text").mapInArrow(scatter, exchange.PACKED).groupBy("part").applyInArrow(
        meet, "set long, group long, spare long, sharing long"), "shared-groups")
    most_shared = Window.partitionBy("set", "spare").orderBy(F.desc("sharing"), "group")
    kept = written(met.withColumn("rank", F.row_number().over(most_shared)).where(
        F.col("rank") > F.col("spare") % NEXT_CLASS).select("set", "group"), "rarer-groups")
    least = kept.groupBy("group").agg(F.min("set").alias("least"))
    return kept.join(least, "group").where("set != least").select(
        F.col("set").alias("a"), F.col("least").alias("b")).distinct()


class CountTree:
    """R-tree over count vectors: each node keeps the greatest coordinates and least size below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.arange(len(points))
        nodes: list[list] = [[0, len(points), -1, -1]]  # begin, end, left child, right child
        greatest, least = [], []
        for node in nodes:  # grows while nodes are split
            own = self.order[node[0]:node[1]]
            below = points[own]
            greatest.append(below.max(0))
            least.append(sizes[own].min())
            if len(own) > LEAF:
                widest = np.argmax(below.max(0) - below.min(0))
                self.order[node[0]:node[1]] = own[np.argsort(below[:, widest], kind="stable")]
                middle = (node[0] + node[1]) // 2
                node[2:] = len(nodes), len(nodes) + 1
                nodes += [[node[0], middle, -1, -1], [middle, node[1], -1, -1]]
        self.begin, self.end, self.left, self.right = np.array(nodes).T
        self.greatest, self.least = np.array(greatest), np.array(least)

    def near(self, point: np.ndarray, size: int, after: int, similar: int) -> np.ndarray:
        """Places beyond ``after`` in leaves that may hold a set that links with the given one."""
        level, leaves = np.zeros(1, int), []
        while len(level):
            bound = np.minimum(point, self.greatest[level]).sum(1)
            level = level[(bound >= least_overlap(size, self.least[level], similar)) & (self.end[level] > after)]
            leaf = self.left[level] < 0
            leaves += [np.arange(max(self.begin[n], after), self.end[n]) for n in level[leaf]]
            level = np.concatenate([self.left[level[~leaf]], self.right[level[~leaf]]])
        return np.concatenate(leaves) if leaves else np.zeros(0, int)


def least_overlap(size: int, other: np.ndarray, similar: int) -> np.ndarray:
    """Shared shingles that sets of these sizes need for a link."""
    return similar * (size + other) / (100 + similar)


def linked_sets(sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """The number of the first member of each set's component under similarity links."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES)
                       for s in sets])
    tree = CountTree(points, sizes)
    values, members = np.unique(np.concatenate(sets), return_inverse=True)
    first, own = np.cumsum(sizes) - sizes, np.zeros(len(values), bool)
    root = np.arange(len(sizes))
    for place, one in enumerate(tree.order[:-1]):
        if (root[tree.order[place + 1:]] == root[one]).all():
            continue
        others = tree.order[tree.near(points[one], sizes[one], place + 1, similar)]
        others = others[root[others] != root[one]]
        needed = least_overlap(sizes[one], sizes[others], similar)
        others = others[np.minimum(points[one], points[others]).sum(1) >= needed]
        if not len(others):
            continue
        mine = members[first[one]:first[one] + sizes[one]]
        own[mine] = True
        begins = np.cumsum(sizes[others]) - sizes[others]
        flat_place = np.arange(sizes[others].sum()) + np.repeat(first[others] - begins, sizes[others])
        both = np.add.reduceat(own[members[flat_place]].astype(np.int64), begins)
        own[mine] = False
        linked = others[100 * both >= similar * (sizes[one] + sizes[others] - both)]
        joined = np.unique(root[np.append(linked, one)])
        root[np.isin(root, joined)] = joined[0]
    return root


def links(docs: DataFrame, sets: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Edges that connect the set names of linked documents, one or fewer for each set and task."""
    near = written(components(neighbours(docs, size, similar)), "neighbourhoods")
    one_text = sets.groupBy("set_name").agg(F.min("doc_key").alias("doc_key"))
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / NEIGHBOURHOOD).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A pair of blocks also compares the sets within each, so a block meets itself only if it is alone.
    members = (near.join(blocks, "component").join(one_text, near.node == one_text.set_name)
               .select("doc_key", "component", "blocks", own.alias("own"), F.explode(
                   F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
               .where("own != other OR blocks = 1")
               .select("doc_key", "component", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high")))
    members = written(members.groupBy("doc_key").agg(
        F.collect_list(F.struct("component", "low", "high")).alias("tasks")), "neighbourhood-members")

    def compare(table: pa.Table) -> pa.Table:
        found = [Shingles(part.column("text"), size) for batch in table.select(["text"]).to_batches()
                 for part in flat.text_slices(batch)]
        names = np.concatenate([f.name for f in found])
        codes = [f.code[a:b] for f in found for a, b in zip(f.first[:-1], f.first[1:])]
        names, place = np.unique(names, return_index=True)
        root = linked_sets([codes[i] for i in place], similar)
        joined = root != np.arange(len(root))
        return pa.table({"a": names[joined], "b": names[root[joined]]})

    # Most corpora are too large to keep one side in memory, so texts are shuffled at any size.
    texts = docs.select("doc_key", "text").join(members.hint("merge"), "doc_key").select(
        "text", F.explode("tasks").alias("task"))
    return texts.select("text", "task.*").groupBy("component", "low", "high").applyInArrow(compare, EDGES)


def near_duplicates(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """``doc_key, doc_id, n_shingles, component_id, group`` of every row of ``docs``.

    ``doc_key`` hashes the id and the text; linked rows share ``group``. The component is the smallest
    ``doc_id`` that links lead to. Null and empty texts have no shingles and
    link with nothing; repeated rows link with each other; an empty table gives
    no rows.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("doc_id", "text").alias("doc_key"))
    sets = written(shingle_sets(keyed, size), "shingle-sets")
    groups = written(components(links(keyed, sets, size, similar)), "similar-sets")
    least = sets.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("least"))
    group = F.coalesce("component", "set_name")
    named = least.join(groups, least.set_name == groups.node, "left").select(
        "set_name", "least", group.alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = written(named.join(smallest, "component").select(
        "set_name", "component_id", F.col("component").alias("group")), "set-components")
    return sets.join(by_set, "set_name", "left").select(
        "doc_key", "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_key")).alias("group"))


def one_of_each(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near copies, with all its columns.

    Columns may have any names. Each row with a null or empty text stays, but for exact repeats of it.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    kept = near_duplicates(docs, size, similar).groupBy("group").agg(F.min(order).alias("first")).select("first.doc_key")
    key = "_doc_key"
    given = apart(docs)
    rows = given.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text")).join(
        kept.withColumnRenamed("doc_key", key), key, "left_semi")
    copies = Window.partitionBy(key).orderBy(key)  # repeated rows share a key
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select(
        given.columns).toDF(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document."""
    return near_duplicates(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")
