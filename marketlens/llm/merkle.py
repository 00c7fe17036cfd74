"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof against it.

Rows are leaves, ordered by id within their group (a source); every ``FANOUT`` digests in a
row become one, up to one digest for each group, and the groups' digests likewise up to the root.

Aligned runs of leaves are partitions, each folded to one digest by itself.  From there the
partitions work as in a butterfly: in each round, a partition asks one partition of every
neighbouring subtree for that subtree's digest, and works out the common ancestor itself.  All
partitions of a subtree know the same ancestors in the end, so nothing has to be sent back
down, and a partition hands its leaves whole proofs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketlens.operators import null_safe_join
from marketlens.session import reliable_checkpoint

FANOUT = 16
LEVELS = 3  # of the tree within a partition, which has FANOUT**LEVELS leaves
SLOTS = 64  # partitions of a subtree that answer for it
PROOF = ArrayType(StructType().add("place", "integer").add("others", "string"))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over values that say their own length, so no two rows read alike; NULL is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def root_from(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest leads to through its proof."""

    def fold(digest: Column, level: Column) -> Column:
        at = level["place"] * 64
        return F.sha2(F.concat(F.left(level["others"], at), digest, F.substr(level["others"], at + 1)), 256)

    return F.aggregate(proof, leaf, fold)


def _numbered(rows: DataFrame, order: Sequence[str], by: str | None = None) -> DataFrame:
    """``rows`` with their ``place`` in ``order`` (NULL first) and the ``total``, within each ``by``.

    Sorted by ranges, so a group may lie in any number of tasks; only the tasks' counts are added up.
    """
    keys = [by] if by else []
    ranks = [F.asc_nulls_first(c) for c in [*keys, *order]]
    placed = rows.repartitionByRange(*ranks).sortWithinPartitions(*ranks)
    placed = reliable_checkpoint(placed.withColumn("row", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("row", 33))
    counts = placed.groupBy("task", *keys).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*keys or [F.lit(0)])
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("task", *keys, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.sum("n").over(whole).alias("total"))
    joined = null_safe_join(placed, counts, ["task", *keys])
    return joined.select(*rows.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"), "total")


def _fold(digests: list[str], levels: int | None) -> list[list[str]]:
    """Digests of each level, from the leaves on; without ``levels`` until one is left."""
    tree = [digests]
    while len(tree[-1]) > 1 if levels is None else len(tree) <= levels:
        below = tree[-1]
        tree.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return tree


def _leaf_tree(leaves: pa.Table, levels: int) -> tuple[pa.Table, list[list[str]]]:
    """A partition's leaves in order, and its tree."""
    leaves = leaves.sort_by("place")
    alone = leaves.column("total")[0].as_py() <= FANOUT**levels
    return leaves, _fold(leaves.column("leaf").to_pylist(), None if alone else levels)


def _exchange(parts: DataFrame) -> DataFrame:
    """One round: every partition learns the digests beside its own and folds them into the next.

    A partition has its number ``spot`` among the ``size`` partitions below its ``node``; of each
    node beside it, it asks the partition with the same spot, modulo ``SLOTS`` and that node's size.
    """
    first = F.floor(F.col("node") / FANOUT) * FANOUT
    asks = parts.select("home", "part", "tree", (F.col("spot") % SLOTS).alias("slot"), F.explode(
        F.sequence(first, F.least(first + FANOUT, "nodes") - 1)).alias("node"))
    answers = parts.where(F.col("spot") < SLOTS).select("tree", "node", F.struct("node", "root", "size").alias("told"),
                                                        F.explode(F.sequence("spot", F.lit(SLOTS - 1).cast("long"), "size")).alias("slot"))
    told = asks.join(answers, ["tree", "node", "slot"]).groupBy("home", "part").agg(
        F.sort_array(F.collect_list("told")).alias("told"))

    def roots(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda t: t["root"]), "")

    place = (F.col("node") % FANOUT).cast("int")
    earlier, later = F.slice("told", F.lit(1), place), F.slice("told", place + 2, F.lit(FANOUT))
    level = F.struct(place.alias("place"), F.concat(roots(earlier), roots(later)).alias("others"))

    def sizes(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda total, t: total + t["size"])

    return parts.join(told, ["home", "part"]).select(
        "home", "part", "tree", F.floor(F.col("node") / FANOUT).alias("node"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
        (F.col("spot") + sizes(earlier)).alias("spot"), sizes(F.col("told")).alias("size"),
        F.sha2(roots(F.col("told")), 256).alias("root"), "subroot", F.array_append("path", level).alias("path"))


def _climb(parts: DataFrame) -> DataFrame:
    """Rounds until every partition knows the root of its tree."""
    columns = parts.columns
    parts = reliable_checkpoint(parts)
    while not parts.where("nodes > 1").isEmpty():
        parts = reliable_checkpoint(
            _exchange(parts.where("nodes > 1")).select(columns).union(parts.where("nodes <= 1")))
    return parts


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             carry: Mapping[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """``leaf, subroot, root, proof`` for every row, digests in lowercase hex.

    A leaf is the digest of ``columns``.  ``proof`` has for each level the leaf's place in its run and
    the digests beside it, joined; ``root_from`` folds it.  A NULL group comes first, as does a
    row without an id; rows with equal ids are ordered by their leaves, and repeated rows are
    leaves of their own.  An empty table gives an empty manifest.  ``carry`` adds further columns.
    """
    carried = {f"carried{i}": (name, column) for i, (name, column) in enumerate((carry or {}).items())}
    leaves = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                         row_digest([F.col(c) for c in columns]).alias("leaf"),
                         *(column.alias(own) for own, (_, column) in carried.items()))
    leaves = _numbered(leaves, ["id", "leaf"], "group")
    homes = _numbered(leaves.select("group").distinct(), ["group"])
    homes = homes.select("group", F.col("place").alias("home"), F.col("total").alias("homes"))
    leaves = reliable_checkpoint(null_safe_join(leaves, homes, ["group"]).drop("group").withColumn(
        "part", F.floor(F.col("place") / FANOUT**levels)))

    def fold(run: pa.Table) -> pa.Table:
        run, tree = _leaf_tree(run, levels)
        return pa.table([*(run.column(c)[:1] for c in ("home", "part", "total", "homes")), [tree[-1][0]]],
                        names=["home", "part", "total", "homes", "root"])

    one = F.lit(1).cast("long")
    parts = leaves.select("home", "part", "total", "homes", "place", "leaf").groupBy("home", "part").applyInArrow(
        fold, "home long, part long, total long, homes long, root string")
    count = F.ceil(F.col("total") / FANOUT**levels)
    homes_of = reliable_checkpoint(parts)
    within = _climb(homes_of.select(
        "home", "part", F.col("home").alias("tree"), F.col("part").alias("node"), count.alias("nodes"),
        (one - 1).alias("spot"), one.alias("size"), "root", F.lit("").alias("subroot"), F.array().cast(PROOF).alias("path")))
    among = _climb(within.join(homes_of.select("home", "part", "homes"), ["home", "part"]).select(
        "home", "part", (one - 1).alias("tree"), F.col("home").alias("node"), F.col("homes").alias("nodes"),
        "spot", "size", "root", F.col("root").alias("subroot"), "path"))

    def prove(run: pa.Table, above: pa.Table) -> pa.Table:
        run, tree = _leaf_tree(run, levels)
        path, proofs = above.column("path")[0].as_py(), []
        for i in range(run.num_rows):
            proof, at = [], i
            for level in tree[:-1]:
                begin = at - at % FANOUT
                proof.append({"place": at - begin,
                              "others": "".join(level[begin:at] + level[at + 1 : begin + FANOUT])})
                at //= FANOUT
            proofs.append(proof + path)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
        tops = [pa.array([above.column(c)[0].as_py()] * run.num_rows) for c in ("subroot", "root")]
        return pa.table([*map(run.column, kept), *tops, pa.array(proofs, kind)], names=schema.names)

    kept = ["id", *carried, "leaf"]
    schema = leaves.select(*kept).schema.add("subroot", "string").add("root", "string").add("proof", PROOF)
    proven = leaves.groupBy("home", "part").cogroup(among.groupBy("home", "part")).applyInArrow(prove, schema)
    return proven.select(F.col("id").alias(id_col), *(F.col(own).alias(name) for own, (name, _) in carried.items()),
                         "leaf", "subroot", "root", "proof")
