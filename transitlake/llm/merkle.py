"""A Merkle manifest of a table: one digest that stands for all rows, and each row's proof against it.

Every group of rows has a tree over its leaves in order; the trees' tops are the leaves of one more
tree, whose top is the root. A node is labelled with the interval of leaf ranks that it covers, so
ancestors are the nodes whose intervals contain a leaf's, and siblings are what is left of a
parent's interval without the node's own.

Nodes are stored in buckets of ``LEVELS`` levels, each over at most 2 ** ``LEVELS`` nodes of the
bucket below. Trees grow a bucket at a time, and proofs are handed down the same way, so the number
of steps grows with the logarithm of the rows and no task ever holds more than one small bucket of a
group, however large that is. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.plans.workspace import checkpoint_root
from transitlake.sources.sinks import index_within

LEVELS = 5
FAN_OUT = 2
STEPS = "array<struct<left:string,right:string>>"


def joined_digest(*parts: Column) -> Column:
    """SHA-256 of texts written one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: ``-`` for each null, else the value's bytes in UTF-8, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return joined_digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _parents(nodes: Column) -> Column:
    """The level above some neighbouring nodes, each parent with the nodes that it covers."""

    def parent(at: Column) -> Column:
        run = F.slice(nodes, at * FAN_OUT + 1, FAN_OUT)
        return F.struct(
            F.get(run, F.lit(0))["lo"].alias("lo"),
            F.element_at(run, -1)["hi"].alias("hi"),
            F.sha2(_digests(run), 256).alias("digest"),
            F.transform(run, lambda n: F.struct(n["lo"], n["hi"], n["digest"])).alias("covers"),
        )

    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(nodes) / FAN_OUT).cast("int") - 1), parent)


def _bucket_above(nodes: DataFrame, sizes: DataFrame, width: int) -> DataFrame:
    """One row per ``width`` leaf ranks of a tree: the interval, its ``ancestors`` and the highest one's digest.

    A row that covers the whole tree is its ``top`` and has no more levels than it needs.
    """
    rows = nodes.groupBy("tree", F.floor(F.col("lo") / width).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("_0")
    )
    ends = {"lo": F.get("_0", F.lit(0))["lo"], "hi": F.element_at("_0", -1)["hi"]}
    rows = rows.withColumns(ends).join(sizes, "tree").withColumn("top", F.col("hi") - F.col("lo") == F.col("leaves"))
    for k in range(LEVELS):
        complete = F.col("top") & (F.size(f"_{k}") <= 1)
        rows = rows.withColumn(f"_{k + 1}", F.when(~complete, _parents(F.col(f"_{k}"))).otherwise(F.array()))
    levels = range(LEVELS, -1, -1)
    return rows.select(
        "tree", "bucket", "lo", "hi", "top",
        F.coalesce(*(F.get(f"_{k}", F.lit(0))["digest"] for k in levels)).alias("digest"),
        F.flatten(F.array(*(F.col(f"_{k + 1}") for k in range(LEVELS)))).alias("ancestors"),
    )


def _below(nodes: DataFrame, buckets: DataFrame, width: int, how: str = "inner") -> DataFrame:
    """``nodes`` with what the bucket containing them knows: ``steps`` up to the root, ``subroot`` and ``root``."""
    around = buckets.select(
        F.col("tree").alias("_tree"), F.col("bucket").alias("_bucket"), "ancestors", F.col("steps").alias("_above"), "subroot", "root"
    ).withColumnRenamed("ancestors", "_ancestors")
    contains = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("lo") / width) == F.col("_bucket"))

    def step(parent: Column) -> Column:
        before = F.filter(parent["covers"], lambda n: n["hi"] <= F.col("lo"))
        after = F.filter(parent["covers"], lambda n: n["lo"] >= F.col("hi"))
        return F.struct(_digests(before).alias("left"), _digests(after).alias("right"))

    path = F.filter("_ancestors", lambda n: (n["lo"] <= F.col("lo")) & (n["hi"] >= F.col("hi")))
    steps = F.concat(F.transform(path, step), F.col("_above"))
    return nodes.join(around, contains, how).withColumn("steps", steps).drop("_tree", "_bucket", "_ancestors", "_above")


def prove(leaves: DataFrame, group: str | None, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the siblings on the way from the leaf to the root.

    ``digest`` is the leaf of a row, ``group`` names the column that parts the trees (null is a group,
    the first one), and ``order`` the one that leaves ascend by, nulls first; rows that agree in it
    go by digest. Columns named like the new ones are replaced, others are kept. Repeated rows are
    leaves each, a lone leaf is its tree's top, and an empty table gives no rows.
    """
    checkpoint_root(leaves.sparkSession)
    # Text that is never null and sorts as the group does.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")) if group else F.lit("")
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), tree.alias("tree"), F.col(order).alias("at"), "digest").checkpoint()
    ranked = index_within(rows, "tree", ["at", "digest"], "lo").withColumn("hi", F.col("lo") + 1)
    ranked = ranked.select("row", "tree", "lo", "hi", "digest").checkpoint()
    sizes = ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")).checkpoint()
    nodes, width, grown = ranked, 1, []
    while not nodes.isEmpty():
        width *= FAN_OUT**LEVELS
        grown.append((width, _bucket_above(nodes, sizes, width).checkpoint()))
        nodes = grown[-1][1].where("not top")
    known = None
    if group and grown:
        tops = grown[0][1].where("top")
        for _, buckets in grown[1:]:
            tops = tops.unionByName(buckets.where("top"))
        known = prove(tops.select("tree", "digest"), None, "tree").select("tree", F.col("steps").alias("_steps"), F.col("root").alias("_root"))
    inside = None
    for width, buckets in reversed(grown):
        tops = buckets.where("top").withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "steps": F.array().cast(STEPS)})
        if known is not None:
            tops = tops.join(known, "tree").withColumns({"steps": F.col("_steps"), "root": F.col("_root")}).drop("_steps", "_root")
        if inside is not None:
            tops = tops.unionByName(_below(buckets.where("not top"), *inside))
        inside = (tops.checkpoint(), width)
    new = ["subroot", "root", "steps"]
    kept = [F.col("row").getField(c).alias(c) for c in leaves.columns if c not in new]
    if inside is None:
        return ranked.select(*kept, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(STEPS).alias("steps"))
    return _below(ranked, *inside).select(*kept, *new)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the given siblings."""
    return F.aggregate(steps, leaf, lambda node, s: joined_digest(s["left"], node, s["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
