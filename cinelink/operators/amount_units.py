"""Amounts given in millions, found and put right.

Budgets, and revenues likewise, spread around a typical amount by orders of magnitude, like a bell
curve over their logarithm. An amount in millions lies six orders below its place on that curve.
The curve and the share of amounts in millions are learned together from all films, and each
amount is then read in the way that is likelier.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLION = 1_000_000.0
# Steps per order of magnitude, and the orders told apart, when amounts are counted for learning.
STEPS, ORDERS = 10, (-6, 18)
# The least spread of the curve in orders of magnitude, for tables with a handful of films.
LEAST_SPREAD = 0.5
_ROUNDS = 100


class AmountCurve(NamedTuple):
    """Mean and spread of the logarithm of amounts in dollars, and the share given in millions."""

    mean: float
    spread: float
    in_millions: float

    def gain(self, size):
        """How much likelier it is that an amount of logarithm ``size`` is in millions (above 0)
        than in dollars (below 0)."""
        odds = math.log(self.in_millions / (1 - self.in_millions))
        return ((size - self.mean) * (size - self.mean) - (size + 6 - self.mean) * (size + 6 - self.mean)) / (2 * self.spread**2) + odds


def fit_curve(sizes: np.ndarray, counts: np.ndarray) -> AmountCurve:
    """Fit by expectation maximisation to ``counts`` of amounts with logarithms ``sizes``."""
    if not counts.sum():
        return AmountCurve(6.0, 1.0, 0.01)
    middle = sizes[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
    curve = AmountCurve(float(middle), 1.0, 0.01)
    for _ in range(_ROUNDS):
        shifted = np.where(sizes < 6, 1 / (1 + np.exp(-np.clip(curve.gain(sizes), -500, 500))), 0.0)
        mean = np.average(sizes + 6 * shifted, weights=counts)
        spread = np.average((1 - shifted) * (sizes - mean) ** 2 + shifted * (sizes + 6 - mean) ** 2, weights=counts) ** 0.5
        # One amount more of each kind than there is keeps the share from reaching 0 or 1.
        share = (np.sum(counts * shifted) + 1) / (counts.sum() + 2)
        curve = AmountCurve(float(mean), max(LEAST_SPREAD, float(spread)), float(share))
    return curve


def learn_amounts(films: DataFrame, columns: "tuple[str, ...]" = ("budget", "revenue")) -> "dict[str, AmountCurve]":
    """The curve of each of ``columns``, from one pass that counts amounts by order of magnitude.
    The counts have a fixed number of rows, however many films there are."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("amount")) for c in columns]))
    amounts = films.select(pairs.alias("of")).select("of.*").where("amount > 0")
    step = F.floor(F.least(F.greatest(F.log10("amount"), F.lit(ORDERS[0])), F.lit(ORDERS[1])) * STEPS)
    counted = amounts.groupBy("column", step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy("column", "step").collect()
    curves = {}
    for column in columns:
        own = [(r.step, r.n) for r in counted if r.column == column]
        steps, counts = np.array(own, np.float64).reshape(-1, 2).T
        curves[column] = fit_curve((steps + 0.5) / STEPS, counts)
    return curves


def in_dollars(column: str, curve: AmountCurve) -> Column:
    """The amount, a million times larger where it is likelier to be in millions. Zero stays, as do
    amounts of a million and more."""
    amount = F.col(column)
    return F.when((amount > 0) & (amount < MILLION) & (curve.gain(F.log10(amount)) > 0), amount * MILLION).otherwise(amount)


def repair_amount_units(films: DataFrame) -> DataFrame:
    """Every row of prepared ``films`` with its amounts as given and as ``corrected_budget`` and
    ``corrected_revenue``."""
    curves = learn_amounts(films)
    corrected = [in_dollars(c, curve).alias(f"corrected_{c}") for c, curve in curves.items()]
    return films.select("title", "release_date", "year", "budget", "revenue", *corrected)
