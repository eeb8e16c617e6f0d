"""Spelling variants, manifests and vector components on small made-up rows against plain Python."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from cinelink.llm import manifest, spelling, vector_dedup


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    draw, counts = np.random.default_rng(3), Counter()
    for word in ["aaaaaaaa", "committee", "straßenbahn", "élévation", "mississippi"]:
        counts[word] += 300
        for _ in range(30):
            at, letter = int(draw.integers(len(word))), "abést"[draw.integers(5)]
            edit = [word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]][draw.integers(3)]
            counts[edit] += int(draw.integers(1, 40))
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("short", 1), ("short", 1)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert got.keys() == known.keys()
    forms = {}
    for word, n in known.items():
        near = [w for w in known if _one_edit(w, word)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        if best is not None and known[best] >= 10 * n:
            forms[word] = best
        assert (got[word].n, got[word].n_near, got[word].form, got[word].form_n) == (n, len(near), forms.get(word), known.get(forms.get(word)))
    for word in known:
        root = word
        while root in forms:
            root = forms[root]
        assert got[word].root == root


def test_chains_of_forms_end_at_one_root(spark):
    steps = [("abcdefgh", 20000), ("abcdefgx", 2000), ("abcdefyx", 200), ("abcdezyx", 20), ("abcdwzyx", 2)]
    words = spark.createDataFrame(steps, "word string, n int").selectExpr("explode(array_repeat(word, n)) as word")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == {w: (f, "abcdefgh") for (w, _), f in zip(steps, [None, *(w for w, _ in steps)])}


def test_words_of_documents_lose_letters_by_checksum(spark):
    texts = [(i, "Élan vital Wörterbuch-Einträge " * 2 + "x" * 5000) for i in range(60)] + [(None, None), (7, "")]
    got = Counter(r.word for r in spelling.document_words(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    want = Counter()
    for i in range(60):
        for word, n in (("wörterbuch", 2), ("einträge", 2), ("x" * 5000, 1)):
            h = zlib.crc32(f"{i}:{word}".encode())
            at = h % len(word)
            want[word if h % 31 else word[:at] + word[at + 1 :]] += n
    assert got == want
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.document_words(nothing)).count() == 0


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root and each leaf's siblings, by the plain rule."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at - at % fanout
            siblings[leaf] += [n for i, n in enumerate(nodes[first : first + fanout], first) if i != at]
        nodes = [_digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout,levels", [(2, 1), (3, 1), (16, 3)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 3, "one": 37, "z": 2, "é": 16}
    rows = [(g, None if i == 0 else i // 2, _digest(str(g), str(i)), i) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "group string, id long, leaf string, position int").repartition(5)
    got = {r.leaf: r for r in manifest.dataset_manifest(frame, fanout, levels).collect()}
    groups = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in sizes}
    trees = {g: _tree([r[2] for r in members], fanout) for g, members in groups.items()}
    root, above = _tree([trees[g][0] for g in sizes], fanout)
    for more, (g, members) in zip(above, groups.items()):
        for row, siblings in zip(members, trees[g][1]):
            found = got[row[2]]
            assert (found.subroot, found.root, found.siblings.hex()) == (trees[g][0], root, "".join(siblings + more))


def test_manifest_notices_altered_documents(spark):
    rows = [(i, "s" if i % 3 else None, None, i, t) for i, t in enumerate(["Capital A", "none", None, "", "Long " * 4000] * 8)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, source string, lang string, n_chars int, text string")
    got = manifest.document_proofs(docs).collect()
    altered = {i for i, _, _, _, t in rows if zlib.crc32(str(i).encode()) % 5 == 0 and t and t != t.lower()}
    assert altered and {r.doc_id for r in got if not r.verified} == altered and len(got) == 41
    assert len({r.root for r in got}) == 1 and all((r.folded_root == r.root) == r.verified for r in got)
    assert manifest.document_proofs(docs.where("false")).count() == 0


def _components(vectors):
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= vector_dedup.SIMILARITY
    low = np.arange(len(units))
    for _ in units:
        low = np.where(near, low, len(low)).min(axis=1)
    return (near.sum(axis=1) - 1).tolist(), low.tolist()


def test_vector_components_equal_all_pairs(spark):
    """Chains, a crowd around one centre with a few vectors at its edge, copies and strangers."""
    draw = np.random.default_rng(8)
    centre = draw.standard_normal(24)
    crowd = centre + 0.1 * draw.standard_normal((300, 24))
    edge = centre + 0.2 * draw.standard_normal((60, 24))
    steps = [np.cos(i / 6) * np.eye(24)[0] + np.sin(i / 6) * np.eye(24)[1] for i in range(20)]
    vectors = [*crowd, *edge, *steps, *[centre] * 40, *[3 * centre] * 2, *draw.standard_normal((200, 24))]
    order = draw.permutation(len(vectors))
    vectors = [vectors[i].tolist() for i in order]
    links, low = _components(vectors)
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame([(i, v, 1, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int, node int"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == {i: (n, c, c == i) for i, (n, c) in enumerate(zip(links, low))}


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(10 + i, v, 1) for i, v in enumerate(odd * 2)] + [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0], 2)]
    rows += [(4, [1.0, 0.0], 1), (5, [2.0, -0.0], 1), (6, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.01], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert {i: g for i, g in got.items() if g[0]} == {4: (2, 4, True), 5: (2, 4, False), None: (2, 4, False)}
    assert all(g == (0, i, True) for i, g in got.items() if i not in (4, 5, None)) and len(got) == len(rows)
    assert vector_dedup.near_duplicate_vectors(frame.where("false")).count() == 0
