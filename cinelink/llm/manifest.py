"""Merkle manifest of a dataset: one root digest that vouches for every row, and a proof per row.

The rows of one group (such as a source) are the leaves of a tree, in order of their ids;
every ``FANOUT`` nodes in a row get a parent until one node is left. The roots of the groups
are then the leaves of one more tree, built the same way.

Each tree is cut into parts of ``FANOUT ** PART_LEVELS`` leaves, and a part finds its own
subtree root. The levels above are a butterfly exchange: in round r, parts swap subtree roots
with those that differ from them in digit r alone, so each holds the whole row of siblings and
hashes the parent itself. After the last round every part has the root and its upper proof,
and nothing needs to travel down the tree. A last subtree that isn't full has fewer parts
than its partners; these then stand in for the missing ones.
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

#: Nodes under one parent.
FANOUT = 16
#: Levels that one task hashes on its own: a part has 4,096 leaves.
PART_LEVELS = 3
#: The columns of a document that its leaf covers.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values as text, each after its length in bytes; ``-`` stands for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(nodes: list[bytes]) -> bytes:
    """The digest of a row of digests."""
    return sha256("".join(map(bytes.hex, nodes)).encode()).digest()


def levels_of(nodes: list[bytes], levels: int, fanout: int) -> list[list[bytes]]:
    """``nodes`` and the levels above them."""
    out = [nodes]
    for _ in range(levels):
        out.append([parent(out[-1][i : i + fanout]) for i in range(0, len(out[-1]), fanout)])
    return out


def height(leaves: int, fanout: int) -> int:
    """Levels above the leaves of a whole tree."""
    return 0 if leaves <= 1 else 1 + height(-(-leaves // fanout), fanout)


def fold(leaf: bytes, position: int, leaves: int, siblings: bytes, fanout: int = FANOUT) -> tuple[bytes, int]:
    """The root that a leaf and its siblings give, and how many bytes of ``siblings`` it took."""
    used = 0
    while leaves > 1:
        first = position - position % fanout
        run = min(fanout, leaves - first)
        others = [siblings[used + 32 * i : used + 32 * i + 32] for i in range(run - 1)]
        others.insert(position - first, leaf)
        leaf, used = parent(others), used + 32 * (run - 1)
        position, leaves = position // fanout, -(-leaves // fanout)
    return leaf, used


def _placed(leaves: DataFrame, place: str) -> DataFrame:
    """``leaves`` (tree, rank, leaf, ...) with their ``position`` in the tree and its number of ``leaves``.

    Rows are sorted across all tasks and written; what counts before a task's rows of a tree
    then comes from one small row per task and tree, so no tree has to fit one task."""
    spark = leaves.sparkSession
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("rank"), F.asc("leaf")]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.withColumn("task", F.spark_partition_id()).write.parquet(f"{place}/sorted")
    rows = spark.read.parquet(f"{place}/sorted")
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("rows"))
    starts = counts.select(
        F.col("tree").alias("of"), F.col("task").alias("by"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(of_tree).alias("leaves"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "task").orderBy(*order[1:])) - 1
    met = F.col("tree").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by"))
    return rows.withColumn("inside", inside).join(starts, met).withColumn("position", F.col("start") + F.col("inside")).drop("of", "by", "start", "inside", "task", "rank")


def _part_roots(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, part, leaves, root) of each part of the placed ``leaves``."""

    def top(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        total = part.column("leaves")[0].as_py()
        root = levels_of(part.column("leaf").to_pylist(), min(levels, height(total, fanout)), fanout)[-1][0]
        return pa.table({"tree": part.column("tree")[:1], "part": part.column("part")[:1], "leaves": [total], "root": [root]})

    return leaves.select("tree", "part", "leaves", "position", "leaf").groupBy("tree", "part").applyInArrow(top, f"tree {leaves.schema['tree'].dataType.simpleString()}, part long, leaves long, root binary")


def _exchanged(parts: DataFrame, place: str, fanout: int, part_size: int) -> DataFrame:
    """``parts`` with the root of their tree and ``upper``, the siblings on the way up to it."""
    spark = parts.sparkSession
    parts = parts.withColumn("upper", F.lit(b""))
    parts.write.parquet(f"{place}/round0")
    parts = spark.read.parquet(f"{place}/round0")
    most = parts.agg(F.max("part")).first()[0]
    span, turn = 1, 0
    while most is not None and span <= most:
        wide, last = span * fanout, F.floor((F.col("leaves") - 1) / part_size)
        # Trees that have their root already take no part in the exchange.
        grows = last >= span
        node = F.floor(F.col("part") / span)
        # How many parts the subtree has, and the places of missing ones that a part fills.
        held = F.least(F.lit(span), last + 1 - node * span)
        offset = F.col("part") % span
        places = F.explode(F.when(grows, F.sequence(offset, F.lit(span - 1), held)).otherwise(F.array(offset))).alias("offset")
        group = ["tree", F.floor(F.col("part") / wide).alias("group"), places]
        sent = parts.select("*", *group[1:]).withColumn("digit", node % fanout)
        swap = Window.partitionBy("tree", "group", "offset").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        met = sent.withColumn("row", F.collect_list("root").over(swap)).where(F.col("offset") == F.col("part") % span)
        above = F.unhex(F.sha2(F.lower(F.array_join(F.transform("row", F.hex), "")), 256))
        others = F.array_join(F.transform(F.filter("row", lambda _, i: i != F.col("digit")), F.hex), "")
        parts = met.select(
            "tree", "part", "leaves", F.when(grows, above).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.concat("upper", F.unhex(others))).otherwise(F.col("upper")).alias("upper"),
        )
        span, turn = wide, turn + 1
        parts.write.parquet(f"{place}/round{turn}")
        parts = spark.read.parquet(f"{place}/round{turn}")
    return parts


def tree_proofs(leaves: DataFrame, fanout: int = FANOUT, part_levels: int = PART_LEVELS) -> DataFrame:
    """``leaves`` (tree, rank, leaf, and any others) with position, leaves, root and siblings.

    The leaves of a tree stand in order of ``rank``, nulls first, then of their digests.
    ``siblings`` joins the digests of the other nodes of each row from the leaf to the root."""
    place, part_size = work_dir(leaves.sparkSession, "manifest"), fanout**part_levels
    placed = _placed(leaves, place).withColumn("part", F.floor(F.col("position") / part_size))
    upper = _exchanged(_part_roots(placed, fanout, part_levels), place, fanout, part_size).drop("leaves")
    added = "position long, leaves long, root binary, siblings binary"
    kept = [f for f in placed.schema if f.name not in ("position", "leaves", "part")]

    def prove(part: pa.Table, above: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        total = part.column("leaves")[0].as_py()
        levels = levels_of(part.column("leaf").to_pylist(), min(part_levels, height(total, fanout)), fanout)
        root, rest = above.column("root")[0].as_py(), above.column("upper")[0].as_py()
        joined = [b"".join(level) for level in levels[:-1]]
        siblings = []
        for at in range(part.num_rows):
            pieces = []
            for level in joined:
                first = 32 * (at - at % fanout)
                pieces += [level[first : 32 * at], level[32 * at + 32 : first + 32 * fanout]]
                at //= fanout
            siblings.append(b"".join([*pieces, rest]))
        out = {f.name: part.column(f.name) for f in kept} | {"position": part.column("position"), "leaves": part.column("leaves")}
        return pa.table(out | {"root": pa.array([root] * part.num_rows, pa.binary()), "siblings": pa.array(siblings, pa.binary())})

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), added])
    return placed.groupBy("tree", "part").cogroup(upper.groupBy("tree", "part")).applyInArrow(prove, schema)


def dataset_manifest(rows: DataFrame, fanout: int = FANOUT, part_levels: int = PART_LEVELS) -> DataFrame:
    """A proof for each of ``rows`` (group, id, leaf as hex text, and any others but tree and rank).

    Adds ``subroot``, the root of the row's group; ``root``, that of all groups in order of their
    names, null first; ``siblings``, the digests that lead from the leaf to the root; and
    ``path``, where the leaf and its group stand: position, leaves, group_position, groups.
    Rows without an id come first in their group. Rows equal in id and leaf are leaves of their own."""
    place = work_dir(rows.sparkSession, "manifest_groups")
    taken = rows.select(F.col("group").alias("tree"), F.col("id").alias("rank"), F.unhex("leaf").alias("leaf"), F.struct("*").alias("given"))
    tree_proofs(taken, fanout, part_levels).write.parquet(f"{place}/leaves")
    proved = rows.sparkSession.read.parquet(f"{place}/leaves")
    groups = proved.where("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("leaf"), F.col("tree").alias("named"))
    tops = tree_proofs(groups, fanout, part_levels).select("named", F.col("root").alias("top"), F.col("siblings").alias("more"), F.col("position").alias("group_position"), F.col("leaves").alias("groups"))
    tops.write.parquet(f"{place}/groups")
    found = proved.join(rows.sparkSession.read.parquet(f"{place}/groups"), F.col("tree").eqNullSafe(F.col("named")))
    return found.select(
        "given.*", F.lower(F.hex("root")).alias("subroot"), F.lower(F.hex("top")).alias("root"),
        F.concat("siblings", "more").alias("siblings"), F.struct("position", "leaves", "group_position", "groups").alias("path"),
    )


def folded_root(manifest: DataFrame, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """``manifest`` without its siblings, and with ``folded_root``: the root that each row's
    digest in column ``leaf`` gives with the siblings of its proof. It equals ``root`` only if
    the row is the one that the manifest was made of."""
    kept = [f for f in manifest.schema if f.name != "siblings"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = []
            for digest, path, siblings in zip(batch.column(leaf).to_pylist(), batch.column("path").to_pylist(), batch.column("siblings").to_pylist()):
                top, used = fold(bytes.fromhex(digest), path["position"], path["leaves"], siblings, fanout)
                roots.append(fold(top, path["group_position"], path["groups"], siblings[used:], fanout)[0].hex())
            yield pa.record_batch({f.name: batch.column(f.name) for f in kept} | {"folded_root": pa.array(roots, pa.string())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return manifest.mapInArrow(check, f"{schema}, folded_root string")


def document_proofs(docs: DataFrame, fanout: int = FANOUT, part_levels: int = PART_LEVELS) -> DataFrame:
    """The proof of every row of ``docs`` by source, tried on the row and on altered copies.

    One row in five, by the checksum of its id, is checked as if the capitals A-Z of its text
    had been lost; its proof then fails unless the text has none. Nulls count as values of
    their own, and columns other than ``DOCUMENT_COLUMNS`` are ignored."""
    covered = [F.col(c) for c in DOCUMENT_COLUMNS]
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    leaf = row_digest(*covered)
    presented = F.when(tampered, row_digest(*covered[:-1], altered)).otherwise(leaf)
    rows = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"), presented.alias("presented"))
    manifest = dataset_manifest(rows, fanout, part_levels)
    digest = F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256")
    checked = folded_root(manifest.select("id", "leaf", "presented", "subroot", "root", "path", "siblings", digest), "presented", fanout)
    return checked.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, checked against altered copies of some of them."""
    return document_proofs(load_table(spark, tables_dir, "documents"))
