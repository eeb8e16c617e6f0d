"""Pack documents into fixed-length token sequences so that alike documents share one.

Each document's hashed word vector is projected to a few dimensions and placed on a Hilbert
curve. Documents are range-partitioned and sorted along the curve, and each partition fills
sequences with its documents in that order, cutting a document where a sequence is full. What
is left at the end of a partition goes into sequences whose lengths are powers of two, so
nothing is padded.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelink.llm.words import byte_table, mix, slices, split_words, split_words_at, text_bytes
from cinelink.sources.tables import load_table

LENGTH = 2048
DIMENSIONS, BITS = 3, 10
#: Words whose token ids a worker remembers, at most.
REMEMBERED_WORDS = 500_000

_AXES = np.random.Generator(np.random.PCG64(3)).normal(size=(64, DIMENSIONS))

#: 0 white space, 1 letters and digits, 2 punctuation that always stands apart from them,
#: 3 the rest: apostrophes, what special tokens are written with, and everything beyond ASCII.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[list(b"\t\n\v\f\r ")] = 0
_KINDS[[b for b in range(128) if chr(b).isalnum()]] = 1
_KINDS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = 2
_FOLDED, _EXACT = byte_table(), byte_table(fold_case=False)


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2**bits.

    Works on all rows at once, from the coarsest bit down: every level undoes the rotation
    of its sub-cube, then the coordinates' bits are Gray-decoded and interleaved."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap if axis else 0
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = (index << 1) | ((x[axis] >> bit) & 1)
    return index


def curve_places(texts: pa.Array) -> np.ndarray:
    """Hilbert index of every text's projected word vector; texts without words lie at its middle cell."""
    words = split_words(texts)
    cell = words.documents() * 64 + (words.hashes & np.uint64(63)).astype(np.int64)
    counts = np.bincount(cell, minlength=64 * len(texts)).reshape(-1, 64).astype(np.float64)
    counts = np.sqrt(counts)
    counts -= counts.mean(axis=1, keepdims=True)
    at = counts @ _AXES / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    cells = np.clip((at / 6 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_index(cells.astype(np.int64))


class WordEncoder:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer encodes the stretches between white space, and between letters and
    plain punctuation, one by one. Each distinct stretch is therefore encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins and ends."""
        data, offsets = text_bytes(texts)
        kinds = _KINDS[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        before = np.concatenate((np.zeros(1, np.uint8), kinds[:-1])) if len(data) else kinds
        cut = first[:-1] | (before == 0) | (before + kinds == 3) & (before != 0) & (kinds != 0) & (kinds != 3) & (before != 3)
        words = split_words_at(data, offsets, np.flatnonzero(cut & (kinds != 0)), kinds != 0, _FOLDED)
        hashes = words.hashes
        if (special := data == ord("<")).any():  # special tokens are written in one case only
            count = np.concatenate(([0], np.cumsum(special)))
            marked = np.flatnonzero(count[words.ends] > count[words.starts])
            exact = split_words_at(data, offsets, words.starts, kinds != 0, _EXACT)
            hashes[marked] = mix(exact.hashes[marked] + np.uint64(1))
        distinct, example, of = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        missing = np.flatnonzero((place == len(self.known)) | (self.known[np.minimum(place, len(self.known) - 1)] != distinct)) if len(self.known) else np.arange(len(distinct))
        if len(missing):
            self._learn(data, words, distinct[missing], example[missing])
            place = np.searchsorted(self.known, distinct)
        starts, sizes = self.starts[place][of], self.sizes[place][of]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        return ids, ends[words.first]

    def _learn(self, data: np.ndarray, words, hashes: np.ndarray, example: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())]
        few = (texts[at : at + 4096] for at in range(0, len(texts), 4096))  # encodings take far more memory than ids
        found = [e.ids for part in few for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate((self.ids, np.array([i for x in found for i in x], np.uint32)))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


class Sequences:
    """Fills sequences with documents in the order they come."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id, self.free = length, first_id, length
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            piece = ids[at : at + self.free]
            self.open.append((doc_id, at, piece, len(ids)))
            at += len(piece)
            self.free -= len(piece)
            if not self.free:
                self._close(self.open)
                self.open, self.free = [], self.length

    def finish(self) -> None:
        """Put the open sequence into full ones whose lengths are powers of two."""
        rest, self.free = self.open, self.length
        while left := sum(len(piece) for _, _, piece, _ in rest):
            room, full, later = 1 << (left.bit_length() - 1), [], []
            for doc_id, at, piece, total in rest:
                head, tail = piece[:room], piece[room:]
                room -= len(head)
                full += [(doc_id, at, head, total)] * bool(len(head))
                later += [(doc_id, at + len(head), tail, total)] * bool(len(tail))
            self._close(full)
            rest = later
        self.open = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, at, piece, total in pieces:
            self.rows.append((doc_id, at, len(piece), piece.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(piece)
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_PIECES)
        self.rows = []
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, _PIECES)], schema=_PIECES)


_PIECES = pa.schema(
    [(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence: doc_id, start (the document's tokens
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    ``tokenizer`` is a file that every machine has at that path; every document ends with
    ``end_id``, which is all that a null or empty text has. Repeated rows are packed each;
    other columns of ``docs`` (doc_id, text) are ignored."""

    @F.arrow_udf("long")
    def place(texts: pa.Array) -> pa.Array:
        whole = pa.record_batch({"text": texts})
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(curve_places(p.column("text")) for p in slices(whole, "text"))]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        packed = Sequences(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = words.encode(part.column("text"))
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1], ends[1:]):
                    packed.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
                yield packed.take()
        packed.finish()
        yield packed.take()

    placed = docs.select("doc_id", "text", place("text").alias("place"))
    # The id parts documents that lie at one place, such as a large group of copies.
    along = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of ``documents`` goes; the vocabulary defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(load_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
