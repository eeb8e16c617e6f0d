"""Short benchmark items, words of every script and vocabulary, against plain Python."""

import numpy as np
import pyarrow as pa

from cinelink.llm import decontamination, quality, toxicity


def fewest_edits(item, text):
    """Word edits that turn the best stretch of ``text`` into ``item``, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_items_of_every_length_are_found_as_by_brute_force():
    draw = np.random.default_rng(3)
    items = [[f"w{k}" for k in draw.integers(0, 40, n)] for n in [*range(1, 13), 15, 20, 31] for _ in range(6)]
    texts = []
    for item in items * 2:
        edited = list(item)
        for _ in range(draw.integers(0, len(item) // 5 + 2)):
            at = int(draw.integers(0, len(edited) + 1))
            edited[at : at + int(draw.integers(0, 2))] = [f"x{at}"] * int(draw.integers(0, 2))
        texts.append([*(f"w{k}" for k in draw.integers(0, 40, 4)), *edited, "end"])
    known = decontamination.prepare_items(np.arange(len(items)), pa.array([" ".join(i) for i in items]))
    doc, item, similarity = decontamination.find_items(pa.array([" ".join(t) for t in texts]), known)
    want = {}
    for d, text in enumerate(texts):
        for i, words in enumerate(items):
            edits = fewest_edits(words, text)
            if 5 * edits <= len(words):
                want[d, i] = 1 - edits / len(words)
    got = dict(zip(zip(doc.tolist(), item.tolist()), similarity.tolist()))
    assert got.keys() == want.keys() and all(abs(got[x] - want[x]) < 1e-9 for x in want)


def test_a_phrase_that_all_items_share_places_none_of_them():
    phrase = "answer the question below with one word"
    items = [f"{phrase} " + " ".join(f"t{i}x{k}" for k in range(20)) for i in range(500)]
    known = decontamination.prepare_items(np.arange(500), pa.array(items))
    assert np.unique(known.runs, return_counts=True)[1].max() == 1
    doc, item, _ = decontamination.find_items(pa.array([f"{phrase} " * 300, f"so {items[7]}"]), known)
    assert (doc.tolist(), item.tolist()) == ([1], [7])


def test_toxic_texts_are_found_without_spaces(spark):
    """Made up: two rare characters side by side stand for an insult; each also occurs alone."""
    draw, texts = np.random.default_rng(6), []
    for k in range(300):
        text = [chr(0x4E00 + c) for c in draw.integers(0, 900, 60)]
        at = int(draw.integers(5, 50))
        text[at : at + 3] = "龘龙x" if k % 3 == 0 else "龙x龘"
        texts.append("".join(text).replace("x", "一"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    found = toxicity.severity(docs, toxicity.train_severity(docs, labels)).where("toxic").collect()
    assert {r.doc_id for r in found} == set(range(0, 300, 3))


def test_quality_tells_texts_apart_by_vocabulary_alone():
    """All words have four letters, and a neighbour vote in plain Python gives the same scores."""
    draw = np.random.default_rng(9)
    words = ["".join(chr(97 + c) for c in row) for row in draw.integers(0, 26, (200, 4))]
    good = np.arange(400) % 2
    texts = pa.array([" ".join(words[k + 100 * g] for k in draw.integers(0, 100, 60)) + "." for g in good])
    counts = quality.text_counts(texts)
    model = quality.fit_quality(counts[:300], good[:300].astype(float))
    scores = model.scores(counts[300:])
    assert ((scores >= 0.5) == good[300:]).mean() >= 0.98
    latent = model.latent(counts)
    for row, score in zip(latent[300:], scores):
        near = sorted(((float(row @ other), label) for other, label in zip(latent[:300], good[:300])), reverse=True)[: quality.NEIGHBOURS]
        weights = [max(cosine, 1e-6) ** 4 for cosine, _ in near]
        assert abs(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights) - score) < 1e-4
