"""A Merkle tree over a dataset, with an inclusion proof for every record.

Records are leaves, ordered within their group; a few neighbours at a time
become one node, until each group has one, and the groups' nodes become the
root in the same way.  With the root alone, anyone can check a record and its
proof, without the rest of the dataset.

A record's place in its group, written in digits, says which node it belongs
to at each level.  Within a block of bounded size, grouping the digits away
one by one nests the nodes of each level in those of the next, so all levels
of a block take one shuffle.  Blocks become the leaves of the level above.  To
emit the proofs, each nested block is opened again by one expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize

FAN = 3
LEVELS = 7
_NO_STEPS = "CAST(array() AS array<struct<before:string,after:string>>)"


def digest_of(parts: Column) -> Column:
    return F.sha2(parts, 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record's fields, each as its byte count and value, so that no two records read alike."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest_of(F.concat(*parts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest_of(F.concat(step["before"], node, step["after"])))


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` (from 0) and ``size`` within ``grp``; a group may span any number of tasks."""
    dealt = materialize(rows.repartitionByRange("grp", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("grp", "part").agg(F.count("*").alias("rows")).select(
        "grp",
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("grp")).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order))
    return (
        dealt.withColumn("place", place).join(counts, ["grp", "part"])
        .select("grp", (F.col("start") + F.col("place") - 1).alias("rank"), "size", "digest", "item")
    )


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of up to FAN ** LEVELS nodes: ``grp``, ``block``, ``size`` (nodes in the group) and the nested ``tree``."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "grp",
        F.expr(f"rank div {FAN**LEVELS}").alias("block"),
        "size",
        *(F.expr(f"(rank div {FAN**level}) % {FAN}").alias(digit) for level, digit in enumerate(digits)),
        F.struct("digest", "item").alias("tree"),
    ).repartition("grp", "block")
    for level, digit in enumerate(digits):
        keys = ["grp", "block", "size", *digits[level + 1 :]]
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "tree")))
        rows = rows.groupBy(*keys).agg(children.alias("children"))
        joined = F.concat_ws("", F.transform("children", lambda child: child["tree"]["digest"]))
        # A group that is down to one node is finished.
        digest = F.when(F.col("size") > FAN**level, digest_of(joined)).otherwise(F.col("children")[0]["tree"]["digest"])
        rows = rows.select(*keys, F.struct(digest.alias("digest"), "children").alias("tree"))
    return rows


def _opened(tree: Column, level: int) -> Column:
    """The leaves of a nested block, each with the siblings on its way up."""
    if level < 0:
        return F.array(F.struct(tree["item"].alias("item"), F.expr(_NO_STEPS).alias("steps")))
    children = tree["children"]

    def siblings(start, length) -> Column:
        return F.concat_ws("", F.transform(F.slice(children, start, length), lambda child: child["tree"]["digest"]))

    def below(child: Column, at: Column) -> Column:
        step = F.struct(siblings(F.lit(1), at).alias("before"), siblings(at + 2, F.lit(FAN)).alias("after"))
        steps = F.when(F.col("size") > FAN**level, F.array(step)).otherwise(F.expr(_NO_STEPS))
        return F.transform(
            _opened(child["tree"], level - 1),
            lambda leaf: F.struct(leaf["item"].alias("item"), F.concat(leaf["steps"], steps).alias("steps")),
        )

    return F.flatten(F.transform(children, below))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks, and so on until each group has one."""
    tiers = []
    while True:
        blocks = materialize(_nest(nodes))
        tiers.append(blocks)
        if not blocks.where("block > 0").limit(1).count():
            return tiers
        nodes = blocks.select(
            "grp",
            F.col("block").alias("rank"),
            F.ceil(F.col("size") / FAN**LEVELS).alias("size"),
            F.col("tree.digest").alias("digest"),
            F.struct("grp", "block").alias("item"),
        )


def _emit(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Open all tiers from the top: ``item`` with ``above``, whose steps now begin at the leaf.

    ``above`` has ``grp``, ``block`` and the rest of the way up; it reaches
    its block as one more row of the same group.
    """
    for blocks in reversed(tiers):
        tree = dict(blocks.dtypes)["tree"]
        rest = dict(above.dtypes)["above"]
        met = (
            blocks.withColumn("above", F.expr(f"CAST(null AS {rest})"))
            .unionByName(above.select("grp", "block", F.expr("CAST(null AS bigint)").alias("size"), F.expr(f"CAST(null AS {tree})").alias("tree"), "above"))
            .groupBy("grp", "block")
            .agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "tree", "above")))
        )
        leaves = met.select("above", F.explode(_opened(F.col("tree"), LEVELS - 1)).alias("leaf"))
        way = F.struct(
            F.concat("leaf.steps", "above.steps").alias("steps"), F.col("above.subroot").alias("subroot"), F.col("above.root").alias("root")
        )
        found = leaves.select(F.col("leaf.item").alias("item"), way.alias("above"))
        above = found if blocks is tiers[0] else found.select("item.grp", "item.block", "above")
    return above


def prove(records: DataFrame, digest: str, group: str, order_by: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every record with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` names the column of the records' digests.  Leaves are ordered by
    ``order_by`` and then by digest, nulls first.  Groups are ordered by their
    name as UTF-8 bytes, a null name first.  ``proof`` lists, from the leaf
    up, the joined digests ``before`` and ``after`` a node among its siblings;
    :func:`fold` applies it.  Repeated records are leaves of their own, and no
    records give no rows.  Texts of any length take part only by their digest.
    """
    item = F.struct(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.col(digest).alias("leaf"))
    order = [f"order{i}" for i in range(len(order_by))]
    leaves = records.select(
        F.coalesce(F.concat(F.lit("."), F.col(f"`{group}`").cast("string")), F.lit("")).alias("grp"),
        *(F.col(f"`{c}`").alias(o) for c, o in zip(order_by, order)),
        F.col(digest).alias("digest"),
        item.alias("item"),
    )
    tiers = _grow(_ranked(leaves, [*order, "digest"]))
    groups = tiers[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "tree.digest", F.struct("grp", "tree.digest").alias("item"))
    top = _grow(_ranked(groups, ["name"]))
    root = top[-1].select("grp", "block", F.struct(F.expr(_NO_STEPS).alias("steps"), F.lit("").alias("subroot"), F.col("tree.digest").alias("root")).alias("above"))
    way = F.struct(F.col("above.steps").alias("steps"), F.col("item.digest").alias("subroot"), F.col("above.root").alias("root"))
    subroots = _emit(top, root).select("item.grp", F.lit(0).cast("long").alias("block"), way.alias("above"))
    return _emit(tiers, subroots).select(
        "item.kept.*", "item.leaf", "above.subroot", "above.root", F.col("above.steps").alias("proof")
    )
