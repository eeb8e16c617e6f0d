"""Text quality by nearest-neighbour voting in a latent space.

A text becomes counts of its words, hashed, of byte-class trigrams (letters, capitals, digits,
white space and kinds of punctuation) and of words that repeat their predecessor. Latent axes come from a
singular value decomposition of labelled texts. The labelled vectors, at most
``LABELLED_ROWS`` of them, are broadcast; every document is compared with all of them in
blocks of exact cosine products, and its nearest neighbours vote with their similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.words import slices, split_plain_words, text_bytes
from cinelink.sources.tables import load_table

LABELLED_ROWS = 6_000
AXES = 48
NEIGHBOURS = 15
#: Documents compared with the labelled vectors in one product.
BLOCK = 512

_CLASSES = 11


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, 9, np.int16)  # other ASCII
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\r\t", b".,", b"!?", b"#$%&*@^~|<>{}[]\\_=+", b"'\"()-:;/")):
        kinds[list(members)] = kind
    kinds[128:] = 10
    return kinds


_KIND = _byte_classes()
_TRIGRAMS = _CLASSES**3
#: Counters that words are hashed into.
WORD_COUNTERS = 1024
DIMENSIONS = _TRIGRAMS + WORD_COUNTERS + 2


class QualityModel(NamedTuple):
    """What counts are centred on, the latent axes, labelled unit vectors and their labels."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        x = (counts - self.centre) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels among each row's nearest neighbours."""
        out = np.full(len(counts), self.good.mean() if len(self.good) else 0.5)
        k = min(NEIGHBOURS, len(self.good))
        for at in range(0, len(counts) if k else 0, BLOCK):
            near = self.latent(counts[at : at + BLOCK]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 4
            out[at : at + BLOCK] = (weight * self.good[best]).sum(axis=1) / weight.sum(axis=1)
        return out


def text_counts(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of its shares of byte-class trigrams, words and repeated words."""
    data, offsets = text_bytes(texts)
    kinds = _KIND[data].astype(np.int64)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(data) > 2:
        code = (kinds[:-2] * _CLASSES + kinds[1:-1]) * _CLASSES + kinds[2:]
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a > 2:
                out[i, :_TRIGRAMS] = np.bincount(code[a : b - 2], minlength=_TRIGRAMS) / (b - a - 2)
    words = split_plain_words(texts)
    counter = (words.hashes % np.uint64(WORD_COUNTERS)).astype(np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b > a:
            out[i, _TRIGRAMS:-2] = np.bincount(counter[a:b], minlength=WORD_COUNTERS) / (b - a)
    of = words.documents()
    same = np.zeros(len(of), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    total = np.maximum(np.diff(words.first), 1)
    out[:, -2] = np.bincount(of, same, len(texts)) / total
    out[:, -1] = np.diff(words.first) == 0
    return np.sqrt(out)


def fit_quality(counts: np.ndarray, good: np.ndarray) -> QualityModel:
    """Latent axes and labelled vectors from the counts and 0/1 labels of a sample."""
    if not len(good):
        return QualityModel(np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, 1)), np.zeros((0, 1)), good)
    centre = counts.mean(axis=0)
    spread = counts.T @ counts - len(counts) * np.outer(centre, centre)
    _, vectors = np.linalg.eigh(spread.astype(np.float64))
    model = QualityModel(centre, vectors[:, : -AXES - 1 : -1], np.zeros((0, AXES)), good)
    return model._replace(vectors=model.latent(counts))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id; labels
    without an id or a quality are left out."""
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = text_counts(part.column("text"))
                yield pa.record_batch({"quality": part.column("quality").cast(pa.int32()), "counts": [x.tobytes() for x in counts]})

    table = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").limit(2 * rows)
    sample = table.mapInArrow(extract, "quality int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(sample.column("counts").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return fit_quality(counts, (np.asarray(sample.column("quality")) > 0).astype(np.float64))


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on) for
    every row of ``docs``. A null text counts as empty and very long ones are read whole; repeated
    rows give repeated results; an empty table gives an empty one; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(x.astype(np.float32) for x in model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                scores = fitted.scores(text_counts(part.column("text"))).clip(0, 1).astype(np.float64)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from the labels that aren't held out."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(~held_out())
    scored = quality_scores(docs, train_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
