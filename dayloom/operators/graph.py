"""Graph algorithms over edge tables, as iterated joins (semi-naive evaluation).

Graphs are keyed by a ``graph`` column set (e.g. ``pipeline_id``); nodes are
``node`` and edges ``src -> dst``. Each round joins only the newest frontier
with the edges, so the work per round is proportional to what changed, and
the number of rounds is the longest path length, not the graph size. Lineage
is cut with reliable checkpoints in the session's checkpoint folder, so a
lost executor recomputes at most a few rounds. Nothing is collected to the
driver except the emptiness test of each frontier.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.session import checkpoint_dir

ROUNDS_APART = 16  # rounds whose rows stay in files of their own before they are merged


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Materialize a round's result in the checkpoint folder.

    Every round reads both the previous frontier and the accumulated result,
    so without a cut the plan would double in size with each round.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first so writing the checkpoint does not compute the round again.
    held = df.persist()
    cut = held.checkpoint(eager=True)
    held.unpersist()
    return cut


def topological_levels(nodes: DataFrame, edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Longest-path depth of every node reachable without passing through a cycle.

    Kahn's algorithm level by level: depth 0 for nodes with no incoming edge;
    a node gets depth k+1 once all its predecessors have a depth and one of
    them got depth k. Nodes on a cycle, or downstream of one, get no row.
    ``nodes``: ``graph + [node]``; ``edges``: ``graph + [src, dst]`` (distinct).
    """
    g = list(graph)
    edges = _cut(edges, 0)  # every round reads them
    indeg = edges.groupBy(*g, F.col("dst").alias("node")).agg(F.count("*").alias("indeg"))
    frontier = (nodes.join(indeg, [*g, "node"], "left_anti")
                .select(*g, "node", F.lit(0).alias("depth")))
    frontier = _cut(frontier, 0)
    levels = frontier
    k = 0
    while not frontier.isEmpty():
        k += 1
        candidates = (frontier.join(edges.withColumnRenamed("src", "node"), [*g, "node"])
                      .select(*g, F.col("dst").alias("node")).distinct())
        ready = (candidates
                 .join(edges.withColumnRenamed("dst", "node"), [*g, "node"])
                 .join(levels.select(*g, F.col("node").alias("src"), F.lit(1).alias("_done")),
                       [*g, "src"], "left")
                 .groupBy(*g, "node")
                 .agg(F.count("*").alias("_in"), F.count("_done").alias("_ok"))
                 .filter(F.col("_in") == F.col("_ok"))
                 .select(*g, "node", F.lit(k).alias("depth")))
        frontier = _cut(ready, k)
        levels = levels.unionByName(frontier)
        if k % ROUNDS_APART == 0:
            levels = _cut(levels, k)
    return levels


def reachable_pairs(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Transitive closure: every distinct ``(src, dst)`` with a path ``src -> ... -> dst``.

    Terminates on cyclic graphs too (a node on a cycle reaches itself).
    """
    g = list(graph)
    base = _cut(edges.select(*g, "src", "dst").distinct(), 0)
    step_edges = base.withColumnRenamed("src", "_mid").withColumnRenamed("dst", "_to")
    reach = base
    delta = reach
    k = 0
    while not delta.isEmpty():
        k += 1
        step = (delta.withColumnRenamed("dst", "_mid").join(step_edges, [*g, "_mid"])
                .select(*g, "src", F.col("_to").alias("dst")).distinct())
        delta = _cut(step.join(reach, [*g, "src", "dst"], "left_anti"), k)
        reach = reach.unionByName(delta)
        if k % ROUNDS_APART == 0:
            reach = _cut(reach, k)
    return reach


def longest_weighted_paths(node_weights: DataFrame, edges: DataFrame, levels: DataFrame,
                           graph: Sequence[str], instance: Sequence[str]) -> DataFrame:
    """Per instance and node: the greatest sum of node weights along a path ending there.

    ``node_weights``: ``graph + instance + [node, w]`` (one row per node of the
    instance); ``edges``: ``graph + [src, dst]``; ``levels`` from
    :func:`topological_levels`. One shuffle brings the nodes of each instance
    together in order of depth, so a single pass meets every node after its
    predecessors. It remembers only the sums of the instance that it is reading.
    """
    g, key = list(graph), [*graph, *instance]
    before = edges.groupBy(*g, F.col("dst").alias("node")).agg(F.collect_set("src").alias("_before"))
    ordered = (node_weights.join(levels.join(before, [*g, "node"], "left"), [*g, "node"])
               .select(*key, "node", "w", "_before", "depth")
               .repartition(*key).sortWithinPartitions(*key, "depth"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, {}
        for batch in batches:
            sums = []
            for *instance_key, node, weight, sources in zip(*(batch.column(c).to_pylist() for c in [*key, "node", "w", "_before"])):
                if instance_key != current:
                    current, best = instance_key, {}
                best[node] = weight + max((best[s] for s in sources or () if s in best), default=0.0)
                sums.append(best[node])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*key, "node"]), pa.array(sums, pa.float64())],
                                             [*key, "node", "best"])

    found = T.StructType([*(ordered.schema[c] for c in [*key, "node"]), T.StructField("best", T.DoubleType())])
    return ordered.mapInArrow(settle, found)


def nearest_sources(sources: DataFrame, edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Every source from which a node can be reached, with the fewest edges between them.

    ``sources``: ``graph + [node]``; ``edges``: ``graph + [src, dst]``. Returns
    ``graph + [node, source, distance]``, distance 1 and up. A pair is found in
    the round of its distance and never again, so cycles end.
    """
    g = list(graph)
    edges = _cut(edges, 0)
    frontier = _cut(edges.join(sources.withColumnRenamed("node", "src"), [*g, "src"], "left_semi")
                    .select(*g, F.col("dst").alias("node"), F.col("src").alias("source"),
                            F.lit(1).alias("distance")).distinct(), 0)
    found = frontier
    distance = 1
    while not frontier.isEmpty():
        distance += 1
        step = (frontier.withColumnRenamed("node", "src").join(edges, [*g, "src"])
                .select(*g, F.col("dst").alias("node"), "source", F.lit(distance).alias("distance")).distinct())
        frontier = _cut(step.join(found, [*g, "node", "source"], "left_anti"), distance)
        found = found.unionByName(frontier)
        if distance % ROUNDS_APART == 0:
            found = _cut(found, distance)
    return found


def reachable_from(starts: DataFrame, edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """``starts`` (``graph + [node]``) and every node that a path of ``edges`` reaches from one of them."""
    g = list(graph)
    edges = _cut(edges, 0)
    frontier = _cut(starts.select(*g, "node").distinct(), 0)
    found = frontier
    k = 0
    while not frontier.isEmpty():
        k += 1
        step = (frontier.withColumnRenamed("node", "src").join(edges, [*g, "src"])
                .select(*g, F.col("dst").alias("node")).distinct())
        frontier = _cut(step.join(found, [*g, "node"], "left_anti"), k)
        found = found.unionByName(frontier)
        if k % ROUNDS_APART == 0:
            found = _cut(found, k)
    return found
