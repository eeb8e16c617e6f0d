"""Word hashes of whole columns of text, computed on Arrow buffers without a Python loop."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text handled at once.
SLICE_BYTES = 1 << 20

#: Characters outside ASCII that separate words, and scripts written without spaces.
_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of several documents: hashes, byte ranges in ``data`` and, for document i,
    the range ``first[i]:first[i + 1]`` of its words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges, equal wherever the bytes are equal."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def documents(self) -> np.ndarray:
        """The document each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> None:
    """Make the powers of the hash's multiplier and of its inverse reach ``n``."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            x = np.full(n, base, np.uint64)
            x[0] = 1
            tables.append(np.multiply.accumulate(x))
        _powers = tables[0], tables[1]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``limit`` bytes, one row at least."""
    if not batch.num_rows:
        return
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_table(separators: Iterable[int] = (), fold_case: bool = True) -> np.ndarray:
    """Values of the 256 bytes for hashing; those of ``separators`` are zero."""
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words in which case and ASCII punctuation don't count.
PLAIN = byte_table(b for b in range(128) if not chr(b).isalnum())


def split_words_at(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, inside: np.ndarray, table: np.ndarray) -> Words:
    """Hash the words of ``data`` that begin at ``starts``; a word ends at the next start, its
    document's end, or the first byte not ``inside``."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[starts] = True
    outside = np.ones(len(data) + 1, bool)
    outside[:-1] = ~inside
    stops = np.flatnonzero(edge | outside)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[data] * _powers[0][: len(data)], dtype=np.uint64)))
    words = Words(np.zeros(0, np.uint64), starts, ends, np.searchsorted(starts, offsets), data, sums)
    return words._replace(hashes=words.span_hashes(starts, ends))


def split_words(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """Hash every maximal run of bytes that ``table`` doesn't make separators."""
    data, offsets = text_bytes(texts)
    inside = table[data] != 0
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = ~inside
    fresh[offsets] = True
    return split_words_at(data, offsets, np.flatnonzero(inside & fresh[:-1]), inside, table)


def split_plain_words(texts: pa.Array) -> Words:
    """Hash words in which case, spaces and punctuation of no script count; every character is
    a word in scripts written without spaces. Byte ranges are those of the folded text."""
    if (text_bytes(texts)[0] >= 128).any():
        raw = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
        folded = pa.array([str(text, "utf-8", "replace").casefold() for text in raw.to_pylist()], pa.large_string())
        spaced = pc.replace_substring_regex(folded, _SEPARATORS, " ")
        texts = pc.replace_substring_regex(spaced, _UNSPACED, r" \1 ")
    return split_words(texts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one document; a shorter document is one run."""
    n = len(words) - size + 1
    if not len(words):
        return words
    if n <= 0:
        size, n = len(words), 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)
