"""Near-duplicate vectors, found in several sorted passes.

Each pass gives a vector a key of concatenated random hashes, sorts all vectors by label and
key across the cluster, and compares each with its next neighbours in that order. Similar
vectors often have equal hashes, so they stand side by side in most passes. The pairs found
are united over all passes.

The windows are bounded, so two exact steps do what they leave. Where more vectors than a
window share a whole key and don't yet form one component, all of them are compared. Then the
links of every vector are counted by comparing it with its whole component. Both work on
pairs of blocks, which bounds the memory of a task and spreads large groups over many. Equal
vectors count as one until the end, so copies cost nothing.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.operators.fuzzy import connected_components
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

#: Cosine of linked vectors at least.
SIMILARITY = 0.98
#: Neighbours that a vector is compared with on each side.
WINDOW = 32
#: The share of pairs at the least similarity that agree in a whole key in some pass. More
#: similar pairs agree more often.
RECALL = 0.9999
#: Directions that a hash chooses from.
DIRECTIONS = 64

RUN = ["run", "low_block", "high_block"]


def hashed(units: np.ndarray, turn: int, hashes: int) -> np.ndarray:
    """(vectors, hashes): for each random rotation the signed axis that a unit vector is closest to."""
    length = units.shape[1]
    axes = np.random.default_rng([turn, length]).standard_normal((hashes, length, min(length, DIRECTIONS)))
    out = np.empty((len(units), hashes), ">u2")
    for i, directions in enumerate(axes):
        along = units @ directions
        nearest = np.abs(along).argmax(axis=1)
        out[:, i] = 2 * nearest + (along[np.arange(len(units)), nearest] > 0)
    return out


def plan_passes(vectors: int, length: int, similarity: float = SIMILARITY) -> tuple[int, int]:
    """Hashes in a key and number of passes: keys are long enough that few of so many vectors
    share one by chance, and passes reach ``RECALL`` at the agreement measured on random pairs."""
    draw = np.random.default_rng(length)
    a, b = draw.standard_normal((2, 4000, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    near = similarity * a + math.sqrt(1 - similarity**2) * b
    agree = min(float((hashed(a, 0, 1) == hashed(near, 0, 1)).mean()), 0.999)
    hashes = max(1, math.ceil(math.log(max(vectors / WINDOW, 1)) / math.log(2 * min(length, DIRECTIONS))))
    return hashes, math.ceil(math.log(1 - RECALL) / math.log(1 - agree**hashes))


def _units(column: pa.Array, kind: str) -> np.ndarray:
    """Vectors of one length, stored as bytes of ``kind``, scaled to length one in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _ends(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it is connected with."""
    ends = np.arange(len(similar))
    while True:
        lower = np.minimum(ends, np.where(similar, ends, len(ends)).min(axis=1, initial=len(ends)))
        if (lower == ends).all():
            return ends
        ends = lower


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str], ready: int = 0) -> Iterator[pa.Table]:
    """Each run of rows that agree in ``keys``: whole, or once it has ``ready`` rows in parts that
    overlap by a window."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = new if held is None else pa.concat_tables([held, new])
        differs = np.zeros(max(rows.num_rows - 1, 0), bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            differs |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(differs) + 1).tolist()]
        for a, b in zip(starts[:-1], starts[1:]):
            yield rows.slice(a, b - a)
        held = rows.slice(starts[-1])
        if ready and held.num_rows >= ready:
            yield held
            held = held.slice(held.num_rows - WINDOW)
    if held is not None and held.num_rows:
        yield held


def _stored(vectors: DataFrame, kind: str) -> DataFrame:
    """vec_id, label, length, digest and bytes of every vector; those that can't be compared have none."""
    usable = "label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    given = vectors.select("vec_id", "label", F.when(F.expr(usable), F.col("embedding")).alias("embedding"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero makes a negative zero a plain one.
            rows = [None if v.as_py() is None else (np.asarray(v.values, kind) + np.zeros(1, kind)).tobytes() for v in batch.column("embedding")]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "length": pa.array([None if r is None else len(r) // np.dtype(kind).itemsize for r in rows], pa.int32()),
                "digest": pa.array([None if r is None else hashlib.sha256(r).digest()[:16] for r in rows], pa.binary()),
                "vector": pa.array(rows, pa.binary()),
            })

    label = vectors.schema["label"].dataType.simpleString()
    return given.mapInArrow(store, f"vec_id long, label {label}, length int, digest binary, vector binary")


def _keyed(nodes: DataFrame, kind: str, turns: range, hashes: int, carry: list[str]) -> DataFrame:
    """``carry`` columns of ``nodes``, repeated for each pass in ``turns`` with the ``key`` there."""
    types = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in carry)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                units = _units(part.column("vector"), kind)
                for turn in turns:
                    keys = [row.tobytes() for row in hashed(units, turn, hashes)]
                    yield pa.record_batch({c: part.column(c) for c in carry} | {"turn": pa.array([turn] * len(keys), pa.int32()), "key": pa.array(keys, pa.binary())})

    return nodes.mapInArrow(key, f"{types}, turn int, key binary")


def _window_links(keyed: DataFrame, kind: str) -> DataFrame:
    """(src, dst) that connect the similar vectors among neighbours in the order of their keys."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["label", "length"], ready=64 * WINDOW):
            units, nodes = _units(run.column("vector"), kind), run.column("node").to_numpy()
            src, dst = [], []
            for at in range(0, len(nodes), WINDOW):
                near = units[at : at + 2 * WINDOW]
                ends = _ends(near @ near.T >= SIMILARITY)
                joined = np.flatnonzero(ends != np.arange(len(ends)))
                src.append(nodes[at + joined])
                dst.append(nodes[at + ends[joined]])
            yield pa.record_batch({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    order = ["label", "length", "key"]
    in_order = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.select("label", "length", "node", "vector").mapInArrow(compare, "src long, dst long").distinct()


def _compared(members: DataFrame, kind: str) -> DataFrame:
    """Compare every two members (run, size, node, copies, vector) of each run.

    Per member and pair of blocks: ``links``, the similar vectors met there, copies included, and
    ``end``, a member that it is connected with. A run of n members has about sqrt(n) / 16
    blocks, so both the copies of a vector and the rows of a task grow with the root of n."""
    blocks = F.ceil(F.sqrt("size") / 16)
    own = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("run", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"), "block", "node", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, RUN):
            units, nodes = _units(run.column("vector"), kind), run.column("node").to_numpy()
            copies, upper = run.column("copies").to_numpy(), run.column("block").to_numpy() == run.column("high_block")[0].as_py()
            inside = run.column("low_block")[0].as_py() == run.column("high_block")[0].as_py()
            links, ends = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            changed = True
            while changed:
                changed = False
                for at in range(0, len(nodes), 512):
                    similar = units[at : at + 512] @ units.T >= SIMILARITY
                    if not inside:
                        similar &= upper[at : at + 512, None] != upper
                    similar[np.arange(len(similar)), at + np.arange(len(similar))] = False
                    links[at : at + 512] = similar @ copies
                    lower = np.minimum(ends[at : at + 512], np.where(similar, ends, len(nodes)).min(axis=1))
                    changed |= bool((lower != ends[at : at + 512]).any())
                    ends[at : at + 512] = lower
            yield pa.record_batch({"node": nodes, "links": links, "end": nodes[ends]})

    dealt = met.repartition(*RUN).sortWithinPartitions(*RUN)
    return dealt.mapInArrow(compare, "node long, links long, end long")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is at least ``SIMILARITY``.
    ``component_id`` is the smallest vec_id reachable by links, and that vector is kept. Without
    a label, and when null, zero, empty or with null or non-finite parts, a vector links with
    nothing; nor do vectors of different lengths. Rows that repeat a vec_id are vectors of their
    own. Other columns are ignored."""
    spark = vectors.sparkSession
    place = work_dir(spark, "vector_duplicates")
    kind = {"float": "<f4", "double": "<f8"}[vectors.schema["embedding"].dataType.elementType.simpleString()]

    def stored(name: str, table: DataFrame) -> DataFrame:
        """Written, so that nothing is computed twice and Spark knows the size when it joins."""
        table.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    rows = stored("rows", _stored(vectors, kind))
    once = rows.where("digest is not null").groupBy("label", "length", "digest")
    once = once.agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    nodes = stored("nodes", once.withColumn("node", F.monotonically_increasing_id()))

    most = nodes.groupBy("length").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.min("length")).first()
    hashes, passes = plan_passes(*most) if most[0] else (1, 0)
    for turn in range(passes):
        keyed = _keyed(nodes, kind, range(turn, turn + 1), hashes, ["label", "length", "node", "vector"])
        _window_links(keyed, kind).write.parquet(f"{place}/links/turn={turn}")
    links = spark.read.parquet(f"{place}/links").select("src", "dst") if passes else spark.createDataFrame([], "src long, dst long")

    def components(of: DataFrame) -> DataFrame:
        ends = of.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        return connected_components(ends, of, "node").withColumnRenamed("label", "component")

    joined = stored("joined", components(links))
    crowded = _crowded(nodes, joined, kind, passes, hashes)
    more = stored("more", _compared(stored("crowded", crowded), kind).where("node != end").select(F.col("node").alias("src"), F.col("end").alias("dst")))
    if not more.isEmpty():
        joined = stored("rejoined", components(links.union(more)))

    sizes = joined.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = joined.join(sizes, "component").join(nodes.select("node", "copies", "vector"), "node").withColumnRenamed("component", "run")
    counts = _compared(members, kind).groupBy("node").agg(F.sum("links").alias("links"))
    named = joined.join(nodes, "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = stored("found", joined.join(named, "component").join(counts, "node").select("node", "component_id", "links"))

    known = nodes.drop("vector").join(found, "node", "left").select(
        "label", "length", "digest", F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    shared = stored("known", known.where("n_links > 0"))
    out = rows.drop("vector").join(shared, ["label", "length", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _crowded(nodes: DataFrame, joined: DataFrame, kind: str, passes: int, hashes: int) -> DataFrame:
    """The members of each key that more vectors share than a window holds, where these belong
    to several components: (run, size, node, copies, vector)."""
    known = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    keys = ["label", "length", "turn", "key"]
    keyed = _keyed(known, kind, range(passes), hashes, ["label", "length", "node", "component"])
    full = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("a"), F.max("component").alias("b"))
    runs = full.where((F.col("size") > WINDOW) & (F.col("a") != F.col("b"))).select(*keys, "size", F.xxhash64(*keys).alias("run"))
    return keyed.join(runs, keys).select("run", "size", "node").join(nodes.select("node", "copies", "vector"), "node")


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """The ids of one vector of each component: (vec_id)."""
    return near_duplicate_vectors(vectors).where("kept").select("vec_id")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and components of all ``embeddings``."""
    return near_duplicate_vectors(load_table(spark, tables_dir, "embeddings"))
