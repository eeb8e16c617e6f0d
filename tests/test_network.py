"""Company scores against a dense solution of the same equations."""

import itertools
from collections import Counter

import numpy as np
import pytest

from cinelink.operators.network import company_rank
from cinelink.plans import reports
from cinelink.plans.linkage import linked_films


def dense_scores(lists):
    films = [sorted({c for c in names or [] if c is not None}) for names in lists]
    names = sorted({c for film in films for c in film})
    at = {c: i for i, c in enumerate(names)}
    joint = np.zeros((len(names), len(names)))
    for film in films:
        for a, b in itertools.permutations(film, 2):
            joint[at[a], at[b]] += 1
    total = joint.sum(axis=0)
    passed = np.where(total > 0, joint / np.maximum(total, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return {c: (int((joint[i] > 0).sum()), scores[i]) for c, i in at.items()}


def check(table, lists):
    got = {r.production_company: (r.partners, r.score) for r in table.collect()}
    want = dense_scores(lists)
    assert got.keys() == want.keys() and abs(sum(s for _, s in got.values()) - 1) < 1e-6
    for name, (partners, score) in want.items():
        assert got[name][0] == partners and got[name][1] == pytest.approx(score, rel=1e-6)


def test_scores_of_linked_films(spark, data_dir):
    place = f"{data_dir}/sf0.01"
    check(reports.central_companies(spark, place), [r.production_companies for r in linked_films(spark, place).collect()])


def test_scores_of_odd_lists(spark):
    """A star with a hundred partners, a pair, a two-sided ring, repeats, nulls and companies alone."""
    lists = [["hub", f"spoke{i}"] for i in range(100)] + [["a", "b"]] * 50 + [[f"ring{i}", f"ring{(i + 1) % 6}"] for i in range(6)]
    lists += [["a", "a", None, "alone"], ["lone"], ["lone", None], [None], [], None, ["", "hub"]]
    check(company_rank(spark.createDataFrame([(x,) for x in lists], "production_companies array<string>")), lists)
    nothing = spark.createDataFrame([([],), (None,)], "production_companies array<string>")
    assert company_rank(nothing).count() == 0
    assert Counter(r.score for r in company_rank(spark.createDataFrame([(["x"],), (["y"],)], "production_companies array<string>")).collect()) == {0.5: 2}
