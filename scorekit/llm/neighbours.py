"""Nearest neighbours by cosine, through a neighbour graph.

The graph is built by NN-descent. It starts from vectors that lie close together in a few
random orders, and then each round joins the neighbours of every vector with one another: the
neighbours of a neighbour are likely neighbours. Queries walk the graph greedily from their own
node and keep the best vectors seen.

Equal vectors share one node, so a common vector is compared once. Building and walking compare
vectors in single precision, which still tells near copies apart; the best vectors seen get
exact cosines in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise, whole_groups

#: Neighbours that each node keeps.
DEGREE = 48
#: Random orders to start from, how many vectors of a run in such an order are compared with
#: each other, and how many neighbours each run gives a vector.
ORDERS = 8
ORDER_BITS = 24
RUN = 2048
RUN_NEIGHBOURS = 20
#: Building ends when a round changes less than this share of the graph.
SETTLED = 0.05
MAX_BUILD_ROUNDS = 12
BEAM = 48
WALK_ROUNDS = 2


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, vector)`` of the rows with an id and a finite vector other than zero."""
    vectors = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return (vectors.where("id IS NOT NULL AND vector IS NOT NULL")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in single precision, and their places in the random orders."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = vectors.astype(np.float32)
        planes = np.random.default_rng(5).normal(size=(vectors.shape[1], ORDERS * ORDER_BITS))
        signs = (vectors @ planes > 0).reshape(-1, ORDERS, ORDER_BITS)
        places = signs @ (1 << np.arange(ORDER_BITS)[::-1])
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * ORDERS
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                          pa.ListArray.from_arrays(ends, places.ravel().astype(np.int64))], ["node", "code", "places"])


def _cosines(codes: np.ndarray) -> np.ndarray:
    codes = codes / np.linalg.norm(codes, axis=1, keepdims=True)
    near = codes @ codes.T
    np.fill_diagonal(near, -2)
    return near


def _edges(nodes: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(others), pa.array(near.astype(np.float32))], ["node", "other", "near"])


def _first_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest of the ``RUN`` vectors that stand together in a random order."""
    for batch in batches:
        for start in range(0, batch.num_rows, RUN):
            part = batch.slice(max(0, min(start, batch.num_rows - RUN)), RUN)
            if part.num_rows < 2:
                continue
            nodes, near = part.column("node").to_numpy(), _cosines(_matrix(part.column("code")))
            k = min(RUN_NEIGHBOURS, len(nodes) - 1)
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            yield _edges(np.repeat(nodes, k), nodes[best.ravel()], np.take_along_axis(near, best, axis=1).ravel())


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours of one vector that are nearer than what the first of them has."""
    for around in whole_groups(batches, "centre"):
        nodes, worst = around.column("node").to_numpy(), around.column("worst").to_numpy()
        near = _cosines(_matrix(around.column("code")))
        left, right = np.nonzero((near > worst[:, None]) & (nodes[:, None] != nodes))
        yield _edges(nodes[left], nodes[right], near[left, right])


def _best(edges: DataFrame, by: str, count: int) -> DataFrame:
    """The ``count`` nearest rows of each value of ``by``; ties go to the smaller node."""
    other = next(c for c in ("other", "node") if c in edges.columns and c != by)
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("near"), other))
    return edges.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def _best_edges(edges: DataFrame) -> DataFrame:
    """The nearest distinct neighbours of every node, with one shuffle for both steps."""
    return _best(edges.repartition("node").dropDuplicates(["node", "other"]), "node", DEGREE)


def neighbour_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vectors in single precision as ``(node, code)`` and the graph as ``(node, other)``: about the
    ``DEGREE`` nearest others of every node."""
    coded = materialise(nodes.mapInArrow(_codes, "node long, code binary, places array<long>"), "codes")
    edges = None
    for k in range(ORDERS):
        placed = coded.select("node", "code", F.col("places")[k].alias("place"))
        some = (placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
                .mapInArrow(_first_neighbours, "node long, other long, near float"))
        edges = some if edges is None else edges.unionByName(some)
    graph = materialise(_best_edges(edges).withColumn("new", F.lit(True)), "graph")
    for _ in range(MAX_BUILD_ROUNDS):
        worst = graph.groupBy("node").agg(F.min("near").alias("worst"), F.count("*").alias("n"))
        worst = worst.select("node", F.when(F.col("n") >= DEGREE, F.col("worst")).otherwise(-2.0).cast("float").alias("worst"))
        back = _best(graph.drop("new"), "other", DEGREE).selectExpr("other AS centre", "node")
        around = graph.selectExpr("node AS centre", "other AS node").unionByName(back).distinct()
        found = (around.join(coded.select("node", "code"), "node").join(worst, "node")
                 .repartition("centre").sortWithinPartitions("centre")
                 .mapInArrow(_join_neighbours, "node long, other long, near float"))
        known = graph.select("node", "other", F.lit(False).alias("new"))
        best = _best_edges(graph.drop("new").unionByName(found))
        graph = materialise(best.join(known, ["node", "other"], "left").withColumn("new", F.coalesce("new", F.lit(True))), "graph")
        changed, size = graph.agg(F.count_if("new"), F.count("*")).first()
        if changed <= SETTLED * size:
            break
    return coded.select("node", "code"), graph.select("node", "other")


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines of ``query_vector`` and ``vector``, in single precision or exact."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (_matrix(batch.column(c)).astype(np.float64, copy=False) for c in ("query_vector", "vector"))
        near = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(near, pa.float64())],
                                         ["query", "node", "near"])


def _scored(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs(query, node)`` with their cosine by ``vectors(node, vector)``."""
    asked = pairs.select("query").distinct().join(vectors.selectExpr("node AS query", "vector AS query_vector"), "query")
    return (pairs.join(asked, "query").join(vectors, "node").select("query", "query_vector", "node", "vector")
            .mapInArrow(_score, "query long, node long, near double"))


def nearest_neighbours(table: DataFrame, queries: F.Column, count: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` nearest found.

    ``queries`` is a condition on the input's columns; every other row is a candidate. Ties go to
    the smaller id. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id; of rows that repeat an id, the one with the smallest vector
    counts. All vectors have the same length.
    """
    asked = table.where(queries).select(F.col(id_column).cast("long").alias("id")).distinct()
    vectors = usable_vectors(table, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = materialise(vectors.withColumn("low", F.xxhash64("vector")).withColumn("high", F.xxhash64(F.reverse("vector"))), "vectors")
    # A node lists the smallest ids of its vector: enough for every query, itself left out.
    order = F.row_number().over(Window.partitionBy("low", "high").orderBy("id"))
    members = vectors.select("id", "low", "high").withColumn("order", order).where(F.col("order") <= count + 1)
    firsts = materialise(vectors.groupBy("low", "high").agg(F.min("id").alias("node")), "firsts")
    members = materialise(members.join(firsts, ["low", "high"]).select("node", "id"), "members")
    nodes = materialise(vectors.join(firsts.select(F.col("node").alias("id")), "id").select(F.col("id").alias("node"), "vector"), "nodes")
    codes, graph = neighbour_graph(nodes)
    codes = codes.withColumnRenamed("code", "vector")
    starts = materialise(vectors.join(asked, "id").join(firsts, ["low", "high"])
                         .select(F.col("node").alias("query"), F.col("id").alias("asked")), "queries")
    seen = starts.select("query", F.col("query").alias("node"), F.lit(2.0).alias("near")).distinct()
    for _ in range(WALK_ROUNDS):
        steps = (_best(seen, "query", BEAM).select("query", "node").join(graph, "node")
                 .select("query", F.col("other").alias("node")).distinct()
                 .join(seen.select("query", "node"), ["query", "node"], "left_anti"))
        seen = materialise(seen.unionByName(_scored(steps, codes)), "seen")
    # Rounding moves a cosine by less than the spread of this many candidates.
    best = _best(seen, "query", 4 * (count + 1)).select("query", "node")
    best = _best(_scored(best, nodes.select("node", "vector")), "query", count + 1)
    found = (starts.join(best, "query").join(members, "node").where(F.col("id") != F.col("asked"))
             .select(F.col("asked").alias("query_id"), F.col("id").alias("vec_id"), F.col("near").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
