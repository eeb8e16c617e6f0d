"""Near-duplicate documents by order MinHash and alignment.

A text's five-word shingles are labelled with how often they occurred before, which makes
them unique. Each of several sketches takes the few shingles with the smallest hashes and
keeps them in text order, so two texts share a sketch only where the same passages follow
each other. In a small group that shares a sketch every two texts are compared. In a large
one all are first compared with a few of their number, which joins most copies of one text
into a class. Texts of large groups that are still in different classes are then compared
wherever they share one of their rarest shingles, as any two similar texts do, so pages that
have little but a template in common are told apart without comparing them. A pair counts
when the shingles that align in order, within a band around the diagonal, are at least 0.8 of
all shingles of both.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.selection import kept_rows
from cinelink.llm.words import mix, shingles, slices, split_plain_words
from cinelink.operators.fuzzy import connected_components
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per text, and shingles in each. Two texts at similarity s share a sketch with
#: probability about 1 - (1 - s**4)**16: 0.9998 at 0.8.
SKETCHES, SKETCH_SHINGLES = 16, 4
#: Texts of the largest group in which every two are compared.
SMALL_GROUP = 16
#: Each value picks one text of every larger group to compare the others with.
CENTRES = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
#: Binary digits of a shingle's hash that pick the counter of its occurrences. Shingles that
#: meet in a counter seem more common than they are, which adds work but loses no pair.
COUNTER_BITS = 22
#: 64-bit numbers that hold the parities of a text's shingles.
PARITY_WORDS = 8

GROUP = ["sketch", "value"]
_MASKS, _FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, (2, SKETCHES, 1), np.uint64) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of a text's shingles: the n-th occurrence of one differs from the others."""
    plain = shingles(words, SHINGLE)
    order = np.argsort(plain, kind="stable")
    ordered = plain[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(plain) else order
    seen = np.empty(len(plain), np.uint64)
    seen[order] = np.arange(len(plain)) - np.repeat(starts, np.diff(np.append(starts, len(plain))))
    return mix(plain + seen * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(items: np.ndarray) -> np.ndarray:
    """One hash per sketch of the smallest items in text order; none for a text without words."""
    if not len(items):
        return np.zeros(0, np.int64)
    taken = min(SKETCH_SHINGLES, len(items))
    step = max(1, (1 << 22) // len(items))
    out = np.zeros(SKETCHES, np.uint64)
    for at in range(0, SKETCHES, step):
        ranks = (items ^ _MASKS[at : at + step]) * _FACTORS[at : at + step]
        smallest = np.sort(np.argpartition(ranks, taken - 1, axis=1)[:, :taken], axis=1)
        for column in smallest.T:
            out[at : at + step] = mix(out[at : at + step] * np.uint64(3) + items[column])
    return out.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two texts' labelled shingles that match in the same order, near the diagonal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    j, i = j[np.argsort(i)], np.sort(i)
    # Texts this similar never drift further apart than the shingles that may be missing.
    j = j[np.abs(j - i) <= min(len(a), len(b)) * (1 / SIMILARITY - 1) + 1]
    if len(j) and (np.diff(j) < 0).any() and len(j) >= SIMILARITY * max(len(a), len(b)):
        ends: list[int] = []
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        return len(ends) / (len(a) + len(b) - len(ends))
    return len(j) / (len(a) + len(b) - len(j))


def _counters(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def telling_shingles(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest of a text's shingles, and for each the size of the largest text that can be
    similar to this one and have no rarer shingle in common with it.

    With the i rarest of n shingles not shared, at most n - i align; similar texts of n and m
    shingles need (n + m) * s / (1 + s). Two similar texts thus always share a shingle that
    allows each the other's size."""
    n, often = len(items), counts[_counters(items)]
    order = np.lexsort((items, often))
    reach = np.floor((1 + 1 / SIMILARITY) * np.arange(n, 0, -1) - n + 1e-9).astype(np.int64)
    useful = (reach >= SIMILARITY * n - 1e-9) & (often[order] > 1)
    return items[order][useful], reach[useful]


def parities(items: np.ndarray) -> np.ndarray:
    """For each of 512 parts of the hash range, a bit that tells whether it holds an odd number of
    ``items``. Two texts differ in at least as many shingles as in these bits."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_plain_words(part.column("text"))
                sizes, found = [], []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    items = labelled_shingles(words.hashes[a:b])
                    sizes.append(len(items))
                    found.append(order_sketches(items))
                digests = [hashlib.sha256((t.as_py() or "").encode()).digest() for t in part.column("text")]
                yield pa.record_batch({
                    "id": part.column("id"), "digest": digests,
                    "size": pa.array(sizes, pa.int64()), "sketches": pa.array(found, pa.list_(pa.int64())),
                })

    return docs.mapInArrow(sketch, "id long, digest binary, size long, sketches array<long>")


def _near_in_size(a: str, b: str) -> Column:
    """Whether texts of so many shingles can be similar enough: at best all of the smaller align."""
    return F.least(a, b) / F.greatest(a, b) >= F.lit(SIMILARITY)


def _small_group_pairs(met: DataFrame) -> DataFrame:
    """Every two texts of the groups that have at most ``SMALL_GROUP``."""
    small = met.where(F.col("n") <= SMALL_GROUP).select(*GROUP, F.col("text_id").alias("src"), "size")
    other = small.withColumnsRenamed({"src": "dst", "size": "other_size"})
    return small.join(other, GROUP).where(F.expr("src < dst") & _near_in_size("size", "other_size")).select("src", "dst")


def _centre_pairs(met: DataFrame) -> DataFrame:
    """Each text of the larger groups with a few texts of its group."""
    large = met.where(F.col("n") > SMALL_GROUP)
    ranks = [F.col("text_id").bitwiseXOR(F.lit(c)) for c in CENTRES]
    picks = [
        F.struct(F.min(rank).bitwiseXOR(F.lit(c)).alias("id"), F.min_by("size", rank).alias("size"))
        for c, rank in zip(CENTRES, ranks)
    ]
    centres = large.groupBy(*GROUP).agg(F.array_distinct(F.array(*picks)).alias("centres"))
    met_centres = large.join(centres, GROUP).select("text_id", "size", F.explode("centres").alias("other"))
    pairs = met_centres.select("text_id", "size", F.col("other.id").alias("centre"), F.col("other.size").alias("centre_size"))
    pairs = pairs.where(F.expr("text_id != centre") & _near_in_size("size", "centre_size"))
    return pairs.select(F.least("text_id", "centre").alias("src"), F.greatest("text_id", "centre").alias("dst"))


def _shingle_counts(bodies: DataFrame) -> np.ndarray:
    """How many shingles of ``bodies`` (id, text) fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_plain_words(part.column("text"))
                for a, b in zip(words.first[:-1], words.first[1:]):
                    np.add.at(counts, _counters(labelled_shingles(words.hashes[a:b])), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"counter": used, "n": counts[used]})

    found = bodies.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(1 << COUNTER_BITS, np.uint32)
    counts[found.column("counter").to_numpy()] = np.minimum(found.column("n").to_numpy(), np.iinfo(np.uint32).max)
    return counts


def _telling(bodies: DataFrame) -> DataFrame:
    """text_id, class_id, size, shingle, reach and parities for the telling shingles of ``bodies`` (id, class_id, text)."""
    shared = bodies.sparkSession.sparkContext.broadcast(_shingle_counts(bodies))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_plain_words(part.column("text"))
                all_items = [labelled_shingles(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
                told = [telling_shingles(items, shared.value) for items in all_items]
                row = np.repeat(np.arange(len(told)), [len(found) for found, _ in told])
                bits = np.array([parities(items) for items in all_items])[row]
                yield pa.record_batch({
                    "text_id": part.column("id").take(pa.array(row)), "class_id": part.column("class_id").take(pa.array(row)),
                    "size": np.array([len(items) for items in all_items], np.int64)[row],
                    "shingle": np.concatenate([found for found, _ in told]).view(np.int64), "reach": np.concatenate([reach for _, reach in told]),
                    "parities": pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * PARITY_WORDS, bits.ravel()),
                })

    return bodies.select("id", "class_id", "text").mapInArrow(tell, "text_id long, class_id long, size long, shingle long, reach long, parities array<long>")


def _near_in_parities(a: str, b: str) -> Column:
    """Whether texts whose parities differ in so many bits can be similar enough: of n and m
    shingles at most (n + m) * (1 - s) / (1 + s) may be in one text only."""
    differ = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return differ <= (F.col("size") + F.col("other_size")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def _split_pairs(told: DataFrame) -> DataFrame:
    """Texts of different classes that can be similar by a shingle of ``told`` which they share
    and by their parities, which tell texts apart that have little but a common passage.

    The smaller of two such texts allows its own size at least. Where most texts that have a
    shingle are of one class, that class is only paired with the others."""
    held = told.groupBy("shingle", "class_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr("reach >= size")).alias("leads"))
    split = held.groupBy("shingle").agg(F.max_by("class_id", "n").alias("main"), F.count(F.lit(1)).alias("classes"), F.max("leads").alias("leads"))
    rows = told.join(split.where("classes > 1 and leads").select("shingle", "main"), "shingle")
    smaller = rows.where("reach >= size")
    similar = F.expr("class_id != other_class_id and other_size between size and reach and size <= other_reach")
    similar &= _near_in_parities("parities", "other_parities")
    larger = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("text_id", "class_id", "size", "reach", "parities", "main")])
    met = smaller.where("class_id != main").join(larger, "shingle")
    met = met.union(smaller.where("class_id = main").join(larger.where("other_class_id != other_main"), "shingle"))
    return met.where(similar).select(F.least("text_id", "other_text_id").alias("src"), F.greatest("text_id", "other_text_id").alias("dst")).distinct()


def _similar(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The (src, dst) of ``pairs`` whose texts in ``bodies`` (id, text) are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.zeros(0, np.uint64)
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            src, texts, others = (batch.column(c) for c in ("src", "text", "other"))
            for i in range(batch.num_rows):
                if src[i].as_py() != last:
                    last, left = src[i].as_py(), labelled_shingles(split_plain_words(texts.slice(i, 1)).hashes)
                good[i] = aligned(left, labelled_shingles(split_plain_words(others.slice(i, 1)).hashes)) >= SIMILARITY
            yield batch.select(["src", "dst"]).filter(pa.array(good))

    other = bodies.select(F.col("id").alias("dst"), F.col("text").alias("other"))
    whole = pairs.join(other, "dst").join(bodies.withColumnRenamed("id", "src"), "src")
    return whole.select("src", "dst", "text", "other").mapInArrow(verify, "src long, dst long")


def _linked(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The number of links (text_id, links) and the class (text_id, class_id) of all linked texts."""
    ends = links.select("src").union(links.select("dst"))
    degree = ends.groupBy(F.col("src").alias("text_id")).agg(F.count(F.lit(1)).alias("links"))
    return degree, connected_components(degree, links, "text_id").withColumnRenamed("label", "class_id")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): id, class_id, class_size, links, kept.

    Documents linked by similar texts, directly or through others, form a class named by its
    smallest id; that document stays. ``links`` counts the different texts found similar to
    this one; in large groups, texts already known to be of one class aren't compared. Equal texts are one text and case and punctuation don't count; texts without
    words are alike only when equal. A null text is empty; a row without doc_id gets an id
    from its text; rows that repeat an id leave one row. Other columns are ignored."""
    spark = docs.sparkSession
    place = work_dir(spark, "near_duplicates")

    def stored(name: str, table: DataFrame) -> DataFrame:
        """Written, so that nothing is computed twice and Spark knows the size when it joins."""
        table.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    bodies = _identified(docs)
    sketched = stored("sketched", _sketched(bodies))
    one = [F.min("id").alias("text_id"), *[F.any_value(c).alias(c) for c in ("size", "sketches")]]
    texts = stored("texts", sketched.groupBy("digest").agg(*one))
    shared = texts.select("text_id", "size", F.posexplode("sketches").alias("sketch", "value"))
    sizes = shared.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored("met", shared.join(sizes, GROUP))
    pairs = stored("pairs", _small_group_pairs(met).union(_centre_pairs(met)).distinct())
    paired = stored("paired", pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    compared = stored("compared", bodies.join(paired, "id", "left_semi"))
    links = stored("links", _similar(pairs, compared).distinct())
    degree, classes = _linked(links)

    crowded = stored("crowded", met.where(F.col("n") > SMALL_GROUP).select("text_id").distinct())
    if not crowded.isEmpty():
        classed = crowded.join(classes, "text_id", "left").select(F.col("text_id").alias("id"), F.coalesce("class_id", "text_id").alias("class_id"))
        crowd = stored("crowd", bodies.join(classed, "id"))
        split = stored("split", _split_pairs(stored("told", _telling(crowd))))
        more = stored("more", _similar(split, crowd.select("id", "text")).distinct())
        if not more.isEmpty():
            degree, classes = _linked(links.union(more).distinct())

    named = texts.select("digest", "text_id").join(degree.join(classes, "text_id"), "text_id", "left")
    known = named.select("digest", F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    member = stored("members", sketched.select("id", "digest").join(known, "digest").select("id", "class_id", "links"))
    sizes = member.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return member.join(sizes, "class_id").select("id", "class_id", "class_size", "links", (F.col("id") == F.col("class_id")).alias("kept"))


def _with_single_ids(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, and an ``id`` that no two different texts have: where
    several share a doc_id, one keeps it and the others get ids from doc_id and text."""
    place = work_dir(docs.sparkSession, "repeated_ids")
    known = F.coalesce("doc_id", F.xxhash64("text"))
    texts = docs.select(known.alias("known"), F.xxhash64("text").alias("hash"))
    texts.groupBy("known").agg(F.min("hash").alias("first"), F.max("hash").alias("last")).where("first != last").write.parquet(place)
    repeated = docs.sparkSession.read.parquet(place)
    rows = docs.select(F.struct("*").alias("row"), known.alias("known"), F.xxhash64("text").alias("hash"))
    own = F.shiftrightunsigned(F.xxhash64("known", "row.text"), 1)
    return rows.join(repeated, "known", "left").select("row", F.when(F.expr("hash != first"), own).otherwise(F.col("known")).alias("id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``near_duplicates`` keeps; different texts
    with the same doc_id count as different documents."""
    rows = _with_single_ids(docs)
    found = near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text")).where("class_size > 1")
    return kept_rows(rows, found, {"id": F.col("id")}).select("row.*")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(load_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
