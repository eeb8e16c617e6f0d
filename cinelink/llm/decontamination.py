"""Find benchmark items inside training documents, exact or lightly edited.

An item counts as found where a window of its size can be turned into it with word edits on
at most a fifth of its words. An edit breaks at most one of the item's separate runs of words, so
of one run more than there may be edits, one is always whole and places the window. The window
also holds at least four fifths of the item's words. Windows that pass both tests, which lose
none, have their exact edit distance computed. Short items are found too, down to one word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.words import Words, mix, shingles, slices, split_plain_words
from cinelink.sources.tables import load_table

SIMILARITY = 0.8
#: Words in a run; items of five words or fewer have shorter ones.
RUN = 3
#: Text of benchmark items that is broadcast at once; more items are searched block by block.
BLOCK_BYTES = 32 << 20
#: Words of windows looked up at once.
_WINDOW_WORDS = 1 << 20


class Items(NamedTuple):
    """Benchmark items: ids, their words as hashes, where each run of words that places them
    occurs, the lengths of such runs, and a sorted key for every word of every item."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    runs: np.ndarray
    run_item: np.ndarray
    run_offset: np.ndarray
    run_sizes: np.ndarray
    members: np.ndarray


def _member_keys(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    return mix(words + (item.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _edits(length: np.ndarray | int):
    """Edits an item of so many words may have."""
    return np.floor((1 - SIMILARITY) * np.asarray(length) + 1e-9).astype(np.int64)


def prepare_items(ids: np.ndarray, texts: pa.Array) -> Items:
    """Index the items that have words by their separate runs that the fewest items share."""
    words = split_plain_words(texts)
    lengths = np.diff(words.first)
    needed = _edits(lengths) + 1
    sizes = np.minimum(RUN, lengths // needed)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for item in np.flatnonzero(lengths):
        own = shingles(words.hashes[words.first[item] : words.first[item + 1]], sizes[item])[:: sizes[item]]
        found.append((own, np.full(len(own), item), np.arange(len(own)) * sizes[item]))
    runs, item, offset = (np.concatenate(x) for x in zip(*found))
    _, kind, shared = np.unique(runs, return_inverse=True, return_counts=True)
    order = np.lexsort((shared[kind], item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    order = order[rank < needed[item[order]]]
    order = order[np.argsort(runs[order], kind="stable")]
    members = np.unique(_member_keys(words.hashes, words.documents()))
    return Items(ids, words.hashes, words.first, runs[order], item[order], offset[order], np.unique(sizes[lengths > 0]), members)


def _words_shared(docs: Words, begin: np.ndarray, end: np.ndarray, items: Items, item: np.ndarray) -> np.ndarray:
    """How many words of each window, from ``begin`` to ``end``, are words of its item."""
    sizes = end - begin
    row = np.repeat(np.arange(len(item)), sizes)
    place = np.arange(len(row)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    keys = _member_keys(docs.hashes[place], item[row])
    at = np.minimum(np.searchsorted(items.members, keys), len(items.members) - 1)
    return np.bincount(row[items.members[at] == keys], minlength=len(item))


def edit_distance_within(pattern: list[int], text: list[int]) -> int:
    """Fewest word edits that turn some stretch of ``text`` into ``pattern``.

    Keeps a column of the edit table as two bit masks of rising and falling differences,
    so a word of ``text`` costs a few operations on integers as wide as the pattern."""
    where: dict[int, int] = {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rising, falling, score = full, 0, len(pattern)
    best = score
    for word in text:
        match = where.get(word, 0)
        diagonal = (((match & rising) + rising) ^ rising) | match | falling
        up, down = falling | ~(diagonal | rising) & full, rising & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        rising, falling = down | ~(diagonal | up) & full, up & diagonal
    return best


def find_items(texts: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, similarity) of every item found, best first for each text and item."""
    docs = split_plain_words(texts)
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if not len(docs.hashes) or not len(items.runs):
        return nothing
    near = np.zeros(1 << 20, bool)
    near[(items.runs >> np.uint64(44)).astype(np.int64)] = True
    places, found_runs = [], []
    for size in items.run_sizes[items.run_sizes <= len(docs.hashes)].tolist():
        runs = shingles(docs.hashes, size)
        at = np.flatnonzero(near[(runs >> np.uint64(44)).astype(np.int64)])
        places.append(at)
        found_runs.append(runs[at])
    if not places:
        return nothing
    hits, runs = np.concatenate(places), np.concatenate(found_runs)
    left, right = (np.searchsorted(items.runs, runs, side) for side in ("left", "right"))
    times = right - left
    which = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, start = items.run_item[which], np.repeat(hits, times) - items.run_offset[which]
    doc = np.repeat(docs.documents()[hits], times)
    doc, item, start = np.unique(np.column_stack((doc, item, start)), axis=0).T
    lengths = items.first[item + 1] - items.first[item]
    allowed = _edits(lengths)
    begin, end = np.maximum(docs.first[doc], start - allowed), np.minimum(docs.first[doc + 1], start + lengths + allowed)
    part = np.cumsum(end - begin) // _WINDOW_WORDS
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    shared = [_words_shared(docs, begin[a:b], end[a:b], items, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    likely = np.concatenate([nothing[0], *shared]) >= lengths - allowed
    doc, item, begin, end, allowed = (x[likely] for x in (doc, item, begin, end, allowed))
    # Windows of one text and item that overlap are searched as one stretch.
    fresh = np.ones(len(doc) + 1, bool)
    fresh[1:-1] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
    first, last = np.flatnonzero(fresh[:-1]), np.flatnonzero(fresh[1:])
    found: dict[tuple[int, int], float] = {}
    for d, i, a, b, most in np.column_stack((doc[first], item[first], begin[first], end[last], allowed[first])).tolist():
        if found.get((d, i), 0) == 1:
            continue
        pattern = items.words[items.first[i] : items.first[i + 1]].tolist()
        edits = edit_distance_within(pattern, docs.hashes[a:b].tolist())
        if edits <= most:
            found[d, i] = max(found.get((d, i), 0), 1 - edits / len(pattern))
    if not found:
        return nothing
    doc, item = np.array(sorted(found)).T
    return doc, item, np.array([found[x] for x in sorted(found)])


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text) in blocks of about ``block_bytes`` of text."""
    usable = benchmark.where("text is not null").select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        table = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if table.num_rows:
            ids = table.column("item_id").fill_null(-1).to_numpy()
            yield prepare_items(ids, table.column("text").combine_chunks())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and similarity for every benchmark item found in a row of ``docs``.

    Case and punctuation don't count. Documents without a find have no row, nor have null
    and empty texts; very long ones are searched whole; repeated rows and items are found each; other columns are ignored. An
    item without id is reported as -1."""

    def search(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*shared.value)
            for batch in batches:
                for part in slices(batch, "text"):
                    doc, item, similarity = find_items(part.column("text"), known)
                    yield pa.record_batch(
                        {"doc_id": part.column("doc_id").take(pa.array(doc)), "item_id": known.ids[item].astype(np.int64), "similarity": similarity}
                    )

        return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, item_id long, similarity double")

    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    for items in item_blocks(benchmark):
        found = found.union(search(items))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, in which no benchmark item is found."""

    def clean(items: Items):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

        @F.arrow_udf("boolean")
        def free(texts: pa.Array) -> pa.Array:
            known, out = Items(*shared.value), []
            for part in slices(pa.record_batch({"text": texts}), "text"):
                good = np.ones(part.num_rows, bool)
                good[find_items(part.column("text"), known)[0]] = False
                out.append(good)
            return pa.array(np.concatenate([np.zeros(0, bool), *out]))

        return free(F.col("text"))

    for items in item_blocks(benchmark):
        docs = docs.where(clean(items))
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
