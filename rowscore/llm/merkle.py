"""Tamper-evident manifest of a table: digests of all rows, hashed in runs up to one root.

Every source has a tree of its own over its rows, and the sources' top digests
are the leaves of one more tree.  A tree is stored as records that lead from a
node's digest to the digests of its children.  The proof of a leaf is found by
descending from the root: the digits of the leaf's rank choose a child at every
step, and the children not chosen are the proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowscore.llm.storage import stored
from rowscore.sources.tables import read_table

# Nodes that are hashed together; also the base of the rank digits.
FANOUT = 16


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of typed values, each written with its length so that no two rows read alike."""
    fields = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's rank in its group (``place``, from 0) and the group's ``size``.

    All rows are sorted by ranges, so a large group is spread over many tasks,
    and only the sizes of its parts are added up.  Null is a group of its own.
    """
    spread = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("row", F.monotonically_increasing_id())
    spread = stored(spread.withColumn("part", F.shiftright("row", 33)), "ranked-rows")
    parts = spread.groupBy("part", *group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("part").alias("own_part"), *[F.col(g).alias(f"own_{g}") for g in group], (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    same = F.col("part") == F.col("own_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"own_{g}"))
    return spread.join(parts, same).select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "size")


@dataclass
class Forest:
    """Trees of digests: each tree's top (tree, height, digest) and, from the lowest level up, its digest-to-children records."""

    tops: DataFrame
    records: list[DataFrame]


def grow(leaves: DataFrame) -> Forest:
    """Hash every run of neighbouring nodes to their parent until each tree has one node left.

    ``leaves`` holds tree, place, size (leaves of the tree) and digest.  A
    tree of one leaf is that leaf.
    """
    nodes, height, tops, records = leaves.select("tree", "place", "size", "digest"), 0, [], []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
        if largest <= 1:
            break
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
            F.expr(f"(min(size) + {FANOUT - 1}) div {FANOUT}").alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "digest"))).getField("digest").alias("children"),
        )
        nodes = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "tree-level")
        # Equal runs share one record.
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        largest, height = -(-largest // FANOUT), height + 1
    found = tops[0]
    for level in tops[1:]:
        found = found.union(level)
    return Forest(found, records)


def descend(forest: Forest, starts: DataFrame, leaves: DataFrame) -> DataFrame:
    """Follow the rank digits of the asked ``leaves`` (tree, place, any others) from the top of their tree.

    ``starts`` holds each tree's tree, height, digest, ``path`` so far and any
    other columns, which all its leaves inherit.  Returns the columns of
    ``leaves`` with the found ``digest``, those inherited and the ``path``:
    for every step from the top, the digests before and after the chosen
    child.  Leaves that share their first digits share those steps.
    """
    others = [c for c in starts.columns if c not in ("tree", "place", "height", "digest", "path")]

    def at(height: int) -> DataFrame:
        return starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path", *others)

    def under(asked: DataFrame, nodes: DataFrame, parent: Column) -> DataFrame:
        nodes = nodes.withColumnsRenamed({"tree": "node_tree", "place": "node_place"})
        return asked.join(nodes, F.col("tree").eqNullSafe(F.col("node_tree")) & (parent == F.col("node_place")))

    nodes = at(len(forest.records))
    for height in range(len(forest.records), 0, -1):
        asked = leaves
        if height > 1:
            asked = leaves.select("tree", F.expr(f"place div {FANOUT ** (height - 1)}").alias("place")).distinct()
        opened = under(asked, nodes.join(forest.records[height - 1], "digest").drop("digest"), F.expr(f"place div {FANOUT}"))
        digit = F.expr(f"cast(place % {FANOUT} as int)")
        step = F.struct(F.slice("children", F.lit(1), digit).alias("before"), F.slice("children", digit + 2, F.lit(FANOUT)).alias("after"))
        nodes = opened.select(*asked.columns, F.get("children", digit).alias("digest"), F.concat("path", F.array(step)).alias("path"), *others)
        if height > 1:
            nodes = nodes.unionByName(at(height - 1))
    single = under(leaves, at(0), F.col("place")).select(*leaves.columns, "digest", "path", *others)
    return nodes.unionByName(single) if forest.records else single


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings of ``proof``, level by level."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(F.array_join(step["before"], ""), node, F.array_join(step["after"], "")), 256))


def proofs(leaves: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf") -> DataFrame:
    """Build the manifest over all ``leaves`` and prove each of them.

    Rows are ordered by source (null first) and key; repeated rows each have
    their place.  Returns the columns of ``leaves`` with subroot (the
    source's), root and ``proof``: from the leaf up, the siblings before and
    after it on every level.  No rows give no rows.
    """
    placed = ranked(leaves.withColumnsRenamed({source: "tree", leaf: "digest"}), ["tree"], [key, "digest"])
    rows = grow(placed)
    tops = stored(rows.tops, "tree-tops")
    sources = ranked(tops.select(F.col("tree").alias("name"), "digest", "height"), [], ["name"]).withColumn("tree", F.lit(0))
    table = grow(sources)
    root = table.tops.select("tree", "height", "digest", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<before: array<string>, after: array<string>>>)").alias("path"))
    starts = descend(table, root, sources.select("tree", "place", "name", "height"))
    starts = stored(starts.select(F.col("name").alias("tree"), "height", "digest", F.col("digest").alias("subroot"), "root", "path"), "source-proofs")
    found = descend(rows, starts, placed.drop("size", "digest"))
    return found.withColumn("proof", F.reverse("path")).drop("place", "path").withColumnsRenamed({"tree": source, "digest": leaf}).select(*leaves.columns, "subroot", "root", "proof")


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Check every document, a fifth of them altered, against the manifest of the unaltered table.

    One document in five has its capitals lower-cased after the manifest was
    made.  Its digest then leads to another root, unless it had none.
    """
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    received = F.when(altered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # Only digests are sorted, never the texts.
    digests = stored(docs.select("doc_id", "source", row_digest(*first, F.col("text")).alias("leaf"), row_digest(*first, received).alias("received")), "row-digests")
    checked = proofs(digests).withColumn("folded_root", fold(F.col("received"), F.col("proof")))
    siblings = F.flatten(F.transform("proof", lambda step: F.concat(step["before"], step["after"])))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
