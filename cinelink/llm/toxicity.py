"""Toxicity as ordered severity grades, by cumulative-link regression.

The model has one weight per text feature, shared by all grades, and one ascending
threshold between neighbouring grades: P(grade > k) = sigmoid(score - threshold k). Features
are whole words and word beginnings, hashed, and pairs of characters in scripts written without
spaces; only those that training rows tie to toxicity get a weight, so neutral words never add
up to a verdict.

Labels say only whether a text is toxic. Its grade is then 1 or 2 by how many different
toxic features it has, split at the median of the toxic training rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.words import Words, mix, slices, split_plain_words
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

#: Labelled rows read for training, at most.
TRAINING_ROWS = 8_000
#: Lengths in bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)


class SeverityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The summed weights of each text's features."""
        of, hashes = text_features(texts, self.features)
        return np.bincount(of, self.weights[np.searchsorted(self.features, hashes)], len(texts))

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) per row and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def _character_pairs(words: Words, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of neighbouring words that are one character each, of three bytes or more,
    as in scripts written without spaces."""
    lead = words.data[words.starts]
    single = words.ends - words.starts == np.where(lead >= 0xF0, 4, np.where(lead >= 0xE0, 3, 0))
    at = np.flatnonzero(single[:-1] & single[1:] & (docs[:-1] == docs[1:]))
    return docs[at], mix(words.hashes[at] * np.uint64(3) + words.hashes[at + 1])


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature hash) pairs in order of the document; only ``wanted`` (sorted) hashes if given."""
    words = split_plain_words(texts)
    docs = words.documents()
    near = np.zeros(1 << 16, bool)
    if wanted is not None:
        near[(wanted >> np.uint64(48)).astype(np.int64)] = True
    found = []
    for length in (None, "pairs", *BEGINNINGS):
        if length is None:
            hashes, of = words.hashes, docs
        elif length == "pairs":
            of, hashes = _character_pairs(words, docs)
        else:
            long = words.ends - words.starts > length
            starts, of = words.starts[long], docs[long]
            hashes = mix(words.span_hashes(starts, starts + length) + np.uint64(length))
        if wanted is not None:
            pick = near[(hashes >> np.uint64(48)).astype(np.int64)]
            hashes, of = hashes[pick], of[pick]
            if len(wanted):
                pick = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                hashes, of = hashes[pick], of[pick]
        found.append((of, hashes))
    of, hashes = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def fit_severity(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, steps: int = 800) -> SeverityModel:
    """Fit on (row, feature) pairs and the 0/1 label per row."""
    keys, column = np.unique(features, return_inverse=True)
    hits = np.bincount(rows, minlength=len(toxic))
    middle = np.median(hits[toxic == 1]) if toxic.any() else 0
    grades = np.where(toxic == 1, np.where(hits > middle, 2, 1), 0)
    weights, low, gap = np.zeros(len(keys)), 1.0, 0.0
    momentum = [np.zeros(len(keys) + 2), np.zeros(len(keys) + 2)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[column], len(toxic))
        at = np.array([low, low + np.exp(gap)])
        above = 1 / (1 + np.exp(np.clip(at - score[:, None], -30, 30)))
        upper = np.column_stack((np.ones(len(toxic)), above))[np.arange(len(toxic)), grades]
        lower = np.column_stack((above, np.zeros(len(toxic))))[np.arange(len(toxic)), grades]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = d_upper - d_lower
        by_first = np.sum(d_lower[grades == 0]) - np.sum(d_upper[grades == 1])
        by_second = np.sum(d_lower[grades == 1]) - np.sum(d_upper[grades == 2])
        slope = np.concatenate((np.bincount(column, by_score[rows], len(keys)) - 0.001 * weights, [by_first + by_second, by_second * np.exp(gap)]))
        momentum[0] = 0.9 * momentum[0] + 0.1 * slope
        momentum[1] = 0.99 * momentum[1] + 0.01 * slope**2
        move = 0.1 * (momentum[0] / (1 - 0.9**step)) / (np.sqrt(momentum[1] / (1 - 0.99**step)) + 1e-9)
        weights, low, gap = np.maximum(0, weights + move[:-2]), low + move[-2], gap + move[-1]
    return SeverityModel(keys, weights, np.array([low, low + np.exp(gap)]))


def toxic_features(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the features that mark toxic texts in ``sample`` (text, toxic).

    A feature counts if, less what chance may add, its share of toxic texts is over four
    times its share of the others."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of, hashes = text_features(part.column("text"))
                yield pa.record_batch({"feature": hashes.view(np.int64), "toxic": part.column("toxic").cast(pa.int32()).take(pa.array(of))})

    total = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    n_toxic, n_clean = max(1, total.toxic or 0), max(1, total.clean or 0)
    counts = sample.mapInArrow(extract, "feature long, toxic int").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("toxic >= 3")
    surely = (F.col("toxic") - 2 * F.sqrt("toxic")) / n_toxic
    lift = surely / ((F.col("clean") + 0.5) / n_clean)
    telling = counts.where(lift > 4).select("feature").toArrow().column("feature").to_numpy()
    return np.sort(telling.astype(np.int64).view(np.uint64))


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels without an id or a toxic value are left out; with no usable label every text
    gets grade 0."""
    usable = labels.where("doc_id is not null and toxic is not null")
    usable = usable.groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    table = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").limit(2 * rows)
    place = work_dir(docs.sparkSession, "severity_sample")
    # A text with many copies would make all of its words look toxic.
    table.groupBy("text").agg(F.max("toxic").alias("toxic")).write.parquet(place)
    sample = docs.sparkSession.read.parquet(place)
    wanted = toxic_features(sample)
    if not len(wanted):
        return SeverityModel(wanted, np.zeros(0), np.array([30.0, 31.0]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of, hashes = text_features(part.column("text"), wanted)
                found = np.split(hashes.view(np.int64), np.searchsorted(of, np.arange(1, part.num_rows)))
                yield pa.record_batch({"toxic": part.column("toxic"), "features": pa.array(found, pa.list_(pa.int64()))})

    fetched = sample.mapInArrow(extract, "toxic int, features array<long>").collect()
    of = np.repeat(np.arange(len(fetched)), [len(r.features) for r in fetched])
    features = np.array([x for r in fetched for x in r.features], np.int64).view(np.uint64)
    return fit_severity(of, features, np.array([r.toxic for r in fetched]))


def severity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 2), grade and toxic for every row of ``docs``.

    A text is toxic when a grade above 0 has at least ``threshold`` probability. Null and
    empty texts get the severity of a text without toxic words; very long ones are read whole;
    repeated rows give repeated results; an empty table gives an empty one; other columns are
    ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = SeverityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                above = fitted.above(fitted.scores(part.column("text")))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "severity": above.sum(axis=1),
                        "grade": (above >= threshold).sum(axis=1).astype(np.int32),
                        "toxic": above[:, 0] >= threshold,
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``severity`` doesn't call toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        fitted = SeverityModel(*shared.value)
        whole = pa.record_batch({"text": texts})
        parts = [fitted.above(fitted.scores(part.column("text")))[:, 0] < threshold for part in slices(whole, "text")]
        return pa.array(np.concatenate([np.zeros(0, bool), *parts]))

    return docs.where(clean(F.col("text")))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every text of ``documents``, learned from ``labels``."""
    docs = load_table(spark, tables_dir, "documents")
    return severity(docs, train_severity(docs, load_table(spark, tables_dir, "labels")))
