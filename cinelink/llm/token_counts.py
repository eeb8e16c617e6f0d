"""Token counts of whole texts under a byte-level BPE vocabulary.

A huge document is encoded in overlapping chunks, and two neighbouring chunks are joined
where both have a token boundary at a place that is a boundary in any context: between a
letter or digit and white space or punctuation, which the splitting pattern never puts into
one piece. When an overlap holds no such place it is widened, up to the whole text if
need be, so the count always equals that of encoding the text in one go while memory
follows the chunk and not the document.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cinelink.llm.words import slices
from cinelink.sources.tables import load_table

CHUNK = 16_384
OVERLAP = 256
#: How a byte-level BPE vocabulary of this kind splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[\s.,;:!?()。，、；：！？])")


class Counter:
    """Counts tokens with the vocabulary of a tokenizer file (JSON, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Such files write printable bytes as themselves and the others as code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.margin = max([1, *map(len, special)])
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
            self.sizes[i] = len(piece)

    def _boundaries(self, text: str) -> np.ndarray:
        """Byte offsets at which tokens of ``text`` begin, and its end."""
        ids = np.array(self.encoding.encode(text, allowed_special="all"), np.int64)
        return np.concatenate(([0], np.cumsum(self.sizes[ids])))

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) <= chunk:
            return len(self.encoding.encode(text, allowed_special="all"))
        total, base, stop = 0, 0, chunk
        ours = self._boundaries(text[base:stop])
        while stop < len(text):
            lap = overlap
            while (start := stop - lap) > base:
                end = min(len(text), start + max(chunk, 2 * lap))
                theirs = self._boundaries(text[start:end])
                if joint := self._joint(text, (base, stop, ours), (start, theirs)):
                    base, tokens, ours = joint
                    total, stop = total + tokens, end
                    break
                lap *= 2
            else:
                stop = min(len(text), stop + (stop - base))
                ours = self._boundaries(text[base:stop])
        return total + len(ours) - 1

    def _joint(self, text: str, left: tuple[int, int, np.ndarray], right: tuple[int, np.ndarray]):
        """The last shared boundary of two overlapping encodings: its place, the left
        tokens before it, and the right boundaries from it on; None if there is none."""
        (base, stop, ours), (start, theirs) = left, right
        places = [m.start() for m in _BOUNDARY.finditer(text, start + self.margin, max(start, stop - self.margin))]
        for place in reversed(places):
            a, b = len(text[base:place].encode()), len(text[start:place].encode())
            i, j = np.searchsorted(ours, a), np.searchsorted(theirs, b)
            if ours[i] == a and theirs[j] == b:
                return place, int(i), theirs[j:] - b
        return None


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per worker and vocabulary."""
    return Counter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is a JSON vocabulary file that every machine has at that path. A null text
    counts as empty; special strings inside a text are one token each; repeated rows give
    repeated results; other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                counts = np.array([tokens.count(t.as_py()) for t in texts], np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                        "n_tokens": counts,
                        "over_limit": counts > limit,
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every text of ``documents``; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(load_table(spark, tables_dir, "documents"), path)
