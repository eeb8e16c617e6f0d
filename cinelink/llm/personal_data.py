"""Find e-mail addresses, IP addresses, card numbers and phone numbers in text.

Fixed rules give the base spans. A semi-Markov conditional random field then reads the
surroundings of every digit and ``@``: it scores whole candidate spans of up to
``LONGEST`` tokens by their features and chooses boundaries and kinds together by dynamic
programming. It learns from the base spans of a bounded sample, and adds what it finds
beside them, such as numbers whose writing the rules don't foresee.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.words import slices
from cinelink.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
#: Tokens of the longest candidate span.
LONGEST = 16
#: Documents searched for training passages, and passages learned from, at most.
TRAINING_ROWS, TRAINING_PASSAGES = 4_000, 500
#: Tokens whose candidate spans are scored together.
BLOCK = 2_000
#: Characters read on either side of a digit or ``@``.
AROUND = 40

Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches of the fixed rules, ordered by kind and start.

    Per kind the leftmost matches that don't overlap count; a match whose numbers fail the
    kind's test is dropped, and nothing inside it is tried again."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            found.append((0, start, done))
        else:
            done = at + 1
        at = text.find("@", done)
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m.group().split(".")))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Where digits and ``@`` are, with their surroundings; what overlaps is one passage."""
    start, end = 0, None
    for hint in _HINT.finditer(text):
        if end is None or hint.start() - AROUND > end:
            if end is not None:
                yield start, end
            start = max(0, hint.start() - AROUND)
        end = min(hint.end() + AROUND, len(text))
    if end is not None:
        yield start, end


def apart(spans: list[Span], known: list[Span]) -> list[Span]:
    """The ``spans`` that touch none of ``known``."""
    ordered = sorted((start, end) for _, start, end in known)
    starts = [start for start, _ in ordered]
    # The furthest that known spans reach, up to and with each in order of their starts.
    reach = [0, *accumulate((end for _, end in ordered), max)]
    return [span for span in spans if reach[bisect_left(starts, span[2])] <= span[1]]


class Candidates:
    """All candidate spans of a passage, or those from some of its tokens on, as token ranges
    with a row of features each."""

    WIDTH = 16

    def __init__(self, text: str, tokens: list[tuple[int, int]] | None = None, starts: range | None = None):
        self.tokens = [m.span() for m in _TOKEN.finditer(text)] if tokens is None else tokens
        words = [text[a:b] for a, b in self.tokens]
        ranges, rows = [], []
        for i in starts or range(len(words)):
            first = words[i]
            if first.isspace():
                continue
            digits, letters, ats, dots, spaces, odd, small = "", 0, 0, 0, 0, 0, True
            before = i > 0 and (words[i - 1][-1].isalnum() or words[i - 1] in ("+", "@", ".", "_", "%", "-"))
            for j in range(i, min(i + LONGEST, len(words))):
                word = words[j]
                if word[0] in "0123456789":
                    digits += word
                    small &= len(word) <= 3 and int(word) <= 255
                elif word.isalpha():
                    letters += 1
                elif word.isspace():
                    spaces += 1
                    continue
                ats += word == "@"
                dots += word == "."
                odd += not (word.isalnum() or word in "+-().@_%")
                if not digits and not ats:
                    continue
                after = j + 1 < len(words) and (words[j + 1][0].isalnum() or words[j + 1] in ("@", "-") or words[j + 1] == "." and j + 2 < len(words) and words[j + 2][0].isalnum())
                n, plain = len(digits), not (letters or ats or odd)
                ranges.append((i, j + 1))
                rows.append(
                    (
                        1, ats == 1 and not (spaces or odd or first == "@" or word == "@"), ats == 1 and word.isalpha() and dots > 0, ats == 0,
                        plain and dots == 3 and j - i == 6 and small, plain and first == "+" and 9 <= n <= 15,
                        plain and not dots and first[0] in "0123456789" and 13 <= n <= 19 and luhn(digits), plain and 9 <= n <= 15,
                        n < 9, letters > 0, spaces > 0, odd > 0, before, after, not (words[j][-1].isalnum()), first in ("(", "+"),
                    )
                )
        self.ranges = np.array(ranges, np.int64).reshape(-1, 2)
        self.features = np.array(rows, np.float64).reshape(-1, self.WIDTH)

    def ending_at(self) -> list[np.ndarray]:
        """The candidates that end before each token position."""
        order = np.argsort(self.ranges[:, 1], kind="stable")
        cuts = np.searchsorted(self.ranges[order, 1], np.arange(len(self.tokens) + 2))
        return [order[a:b] for a, b in zip(cuts, cuts[1:])]


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most likely division of a passage into spans and single tokens outside of any.

    Leaving a token out costs nothing, so only candidates that score above zero can be chosen.
    They are few, and found block by block, so long passages need little memory."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    best, via = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
    ending: dict[int, list[tuple[float, int, int]]] = {}
    for at in range(0, len(tokens), BLOCK):
        # Features also look at the token before a span and two after it.
        first, last = max(0, at - 1), min(at + BLOCK, len(tokens))
        found = Candidates(text, tokens[first : last + LONGEST + 2], range(at - first, last - first))
        scores = found.features @ weights
        for i in np.flatnonzero(scores.max(axis=1, initial=0) > 0):
            start, end = (found.ranges[i] + first).tolist()
            ending.setdefault(end, []).append((float(scores[i].max()), start, int(scores[i].argmax())))
        for end in range(at + 1, last + 1):
            best[end] = best[end - 1]
            for score, start, kind in ending.pop(end, ()):
                if best[start] + score > best[end]:
                    best[end], via[end] = best[start] + score, (start, kind)
    spans, end = [], len(tokens)
    while end > 0:
        if via[end] is None:
            end -= 1
            continue
        start, kind = via[end]
        spans.append((kind, tokens[start][0], tokens[end - 1][1]))
        end = start
    return spans[::-1]


def train_spans(texts: list[str], rounds: int = 12) -> np.ndarray:
    """Feature weights per kind that make the base spans of ``texts`` most likely.

    Gradient ascent on the conditional likelihood, whose expectations come from the
    forward and backward sums over all divisions of a passage."""
    weights = np.zeros((Candidates.WIDTH, len(KINDS)))
    weights[0] = -4
    examples = []
    for text in texts:
        found = Candidates(text)
        if len(found.ranges):
            place = {(found.tokens[a][0], found.tokens[b - 1][1]): i for i, (a, b) in enumerate(found.ranges)}
            gold = np.zeros((len(found.ranges), len(KINDS)))
            for kind, start, end in base_spans(text):
                if (start, end) in place:
                    gold[place[start, end], kind] = 1
            examples.append((found, found.ending_at(), gold))
    speed = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for found, ending, gold in examples:
            scores = np.clip(found.features @ weights, -50, 50)
            whole = np.logaddexp.reduce(scores, axis=1)
            n = len(found.tokens)
            ahead, back = np.zeros(n + 1), np.full(n + 1, -np.inf)
            for end in range(1, n + 1):
                spans = ending[end]
                ahead[end] = np.logaddexp.reduce(np.append(ahead[found.ranges[spans, 0]] + whole[spans], ahead[end - 1]))
            back[n] = 0
            for end in range(n, 0, -1):
                back[end - 1] = np.logaddexp(back[end - 1], back[end])
                starts = found.ranges[ending[end], 0]
                back[starts] = np.logaddexp(back[starts], back[end] + whole[ending[end]])
            chance = np.exp(ahead[found.ranges[:, :1]] + scores + back[found.ranges[:, 1:]] - ahead[n])
            slope = found.features.T @ (gold - chance) - 1e-4 * weights
            speed += slope**2
            weights += 0.5 * slope / np.sqrt(speed)
    return weights


def sample_passages(docs: DataFrame, rows: int = TRAINING_ROWS, most: int = TRAINING_PASSAGES) -> list[str]:
    """At most ``most`` passages from ``rows`` documents, both chosen by hash."""
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            yield pa.record_batch({"passage": pa.array([t[a:b] for t in texts for a, b in passages(t) if b - a < 400], pa.string())})

    found = docs.join(chosen, "doc_id").select("text").mapInArrow(extract, "passage string").distinct()
    return [r.passage for r in found.orderBy(F.xxhash64("passage"), "passage").limit(most).collect()]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of base spans of each kind, base_spans
    and spans as ``kind:start:end`` in code points, comma-joined by kind and start.

    ``spans`` holds the base spans and those of the random field that touch none of them.
    Null and empty texts have none, and long texts are read whole; repeated rows give repeated
    results; other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, base, every = [], [], []
                for value in part.column("text"):
                    text = value.as_py() or ""
                    known = base_spans(text)
                    more = [(k, s + a, e + a) for a, b in passages(text) for k, s, e in best_spans(text[a:b], weights)]
                    more = apart(more, known)
                    counts.append([sum(k == kind for k, _, _ in known) for kind in range(len(KINDS))])
                    base.append(_written(known))
                    every.append(_written(known + more))
                columns = {f"n_{kind}": pa.array(c, pa.int64()) for kind, c in zip(KINDS, zip(*counts))}
                yield pa.record_batch({"doc_id": part.column("doc_id"), **columns, "base_spans": base, "spans": every})

    counts = "".join(f"n_{kind} long, " for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {counts}base_spans string, spans string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    found = personal_data(docs, train_spans(sample_passages(docs)))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
