"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are hashed into leaves. The leaves of each group form a tree with up to eight children a
node, and the roots of the groups, in group order, are the leaves of one more tree. Whoever holds
a row, its proof and the root can tell whether the row is still what it was, without any other row.

Proofs are found by pointer jumping. Each node starts with the siblings it needs to reach its
parent. Joining the table with itself appends the siblings that the ancestor holds, so the
distance covered doubles each time, and a tree of any height takes a few joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise
from scorekit.operators.joins import sized_broadcast

FAN = 8
#: The tree above the groups; groups are numbered from 0.
TOP = -1
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of the values: ``-`` for null, else byte length, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of its ``proof``."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def merkle_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves``, which have a ``leaf`` digest, with ``subroot``, ``root`` and ``proof``.

    The leaves of a ``group`` stand by ``order``, nulls first; those that tie stand by digest, so
    the root doesn't depend on how rows are stored. Groups are ordered by their bytes as text,
    null first. A lone leaf is its group's root, a lone group's root is the root of all, and then
    a proof may be empty. A proof is an array of (left, right) siblings, one entry a level. Other
    columns of ``leaves`` stay as they are, except those called like one of the three new ones,
    which give way. An empty table gives no rows.
    """
    numbered, groups = _number(leaves, group, order)
    sizes = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    below = _inner_nodes(numbered.select("tree", "index", "size", "digest"), sizes[1] or 0)
    lone = numbered.where("size = 1").select("tree", "digest")
    subroots = materialise(lone.unionByName(below.where("size = 1").select("tree", "digest")), "subroots")
    top = _inner_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"),
                                       F.lit(sizes[0]).alias("size"), "digest"), sizes[0])
    root = (top if sizes[0] > 1 else subroots.withColumn("size", F.lit(1))).where("size = 1").first()
    paths = _jump(below.unionByName(top), sizes[0], _height(sizes[1] or 0) + _height(sizes[0]))

    reached = (numbered.withColumn("parent", _parent(F.lit(0), sizes[0])).withColumn("at", _place_in_run())
               .join(paths.withColumnRenamed("node", "parent"), "parent", "left"))
    proof = F.when(F.col("children").isNull(), F.array().cast(_PROOF)).otherwise(
        F.concat(F.array(_siblings("children", "at")), "proof"))
    kept = [f"row.`{c}`" for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    return (reached.withColumn("proof", proof)
            .join(sized_broadcast(subroots.withColumnRenamed("digest", "subroot")), "tree")
            .select(*kept, "subroot", F.lit(root["digest"] if root else None).alias("root"), "proof"))


def _number(leaves: DataFrame, group: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Leaves with their group's number and size and their index in it; and the groups.

    All leaves are sorted over ranges, so a large group spreads over many tasks. What goes
    before a range is known from one count for each group in each range.
    """
    rows = materialise(leaves.select(F.struct("*").alias("row"), F.col(group).cast("string").alias("group"),
                                     F.col(order).alias("order"), F.col("leaf").alias("digest")), "leaves")
    keys = ["group", "order", "digest"]
    placed = materialise(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .select("row", "group", "digest", F.monotonically_increasing_id().alias("place")), "ordered_leaves")
    stretch = F.shiftright("place", 33)  # the number of the sorted range, as Spark composes these ids
    stretches = placed.groupBy("group", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    whole = Window.partitionBy("group")
    before = F.sum("rows").over(whole.orderBy("stretch")) - F.col("rows")
    stretches = stretches.select("group", "stretch", "first", before.alias("before"), F.sum("rows").over(whole).alias("size"))
    groups = stretches.groupBy("group").agg(F.first("size").alias("size")).select(
        "group", "size", (F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))) - 1).cast("long").alias("tree"))
    groups = materialise(groups, "groups")  # one row per group
    named = stretches.join(groups.select(F.col("group").alias("name"), "tree"), F.col("group").eqNullSafe(F.col("name")))
    small = sized_broadcast(named.select("name", "tree", "stretch", "first", "before", "size"))
    numbered = placed.join(small, (stretch == F.col("stretch")) & F.col("group").eqNullSafe(F.col("name"))).select(
        "row", "digest", "tree", "size", (F.col("before") + F.col("place") - F.col("first")).alias("index"))
    return numbered, groups


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = math.ceil(size / FAN), levels + 1
    return levels


def _inner_nodes(nodes: DataFrame, largest: int) -> DataFrame:
    """All nodes above ``nodes(tree, index, size, digest)``, ``size`` being the nodes of a tree on that level."""
    spark = nodes.sparkSession
    inner = spark.createDataFrame([], "tree long, index long, size long, digest string, children array<string>, level int")
    for level in range(1, _height(largest) + 1):
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"index DIV {FAN}").alias("parent"), "size").agg(
            F.array_sort(F.collect_list(F.struct("index", "digest")))["digest"].alias("children"))
        nodes = materialise(runs.select(
            "tree", F.col("parent").alias("index"), F.ceil(F.col("size") / FAN).alias("size"),
            F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children", F.lit(level).alias("level")), f"level{level}")
        inner = inner.unionByName(nodes)
    return inner


def _parent(level: Column, groups: int) -> Column:
    """The node above; null for the root of all."""
    def node(tree: Column, level: Column, index: Column) -> Column:
        return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), index.cast("long").alias("index"))
    inside = node(F.col("tree"), level + 1, F.expr(f"index DIV {FAN}"))
    above = node(F.lit(TOP), F.lit(1), F.expr(f"tree DIV {FAN}"))
    return F.when(F.col("size") > 1, inside).when((F.col("tree") != TOP) & F.lit(groups > 1), above)


def _place_in_run() -> Column:
    return (F.when(F.col("size") > 1, F.col("index")).otherwise(F.col("tree")) % FAN).cast("int")


def _siblings(children: str, at: str) -> Column:
    return F.struct(F.concat_ws("", F.slice(children, F.lit(1), F.col(at))).alias("left"),
                    F.concat_ws("", F.slice(children, F.col(at) + 2, F.lit(FAN))).alias("right"))


def _jump(nodes: DataFrame, groups: int, height: int) -> DataFrame:
    """``(node, children, proof)`` for every inner node, its proof reaching the root of all.

    A node many others jump to stands high in the tree, where there are few: either no key
    of these joins is common, or the side looked up is small enough to be broadcast.
    """
    nodes = nodes.select(F.struct("tree", "level", "index").alias("node"), "children",
                         _parent(F.col("level"), groups).alias("ancestor"), _place_in_run().alias("at"))
    parents = nodes.select(F.col("node").alias("ancestor"), F.col("children").alias("run"))
    hops = materialise(nodes.join(parents, "ancestor", "left").select(
        "node", "children", "ancestor",
        F.when(F.col("run").isNotNull(), F.array(_siblings("run", "at"))).otherwise(F.array().cast(_PROOF)).alias("proof")), "hops")
    reach = 1
    while reach < height - 1:
        targets = hops.select("ancestor").distinct()
        further = hops.join(targets.withColumnRenamed("ancestor", "node"), "node", "left_semi").select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("proof").alias("rest"))
        hops = materialise(hops.join(sized_broadcast(further), "ancestor", "left").select(
            "node", "children", F.col("next").alias("ancestor"),
            F.concat("proof", F.coalesce("rest", F.array().cast(_PROOF))).alias("proof")), "hops")
        reach *= 2
    return hops.select("node", "children", "proof")
