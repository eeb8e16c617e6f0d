from collections import Counter

from pyspark.sql import DataFrame


def freeze(v):
    if isinstance(v, list):
        return tuple(freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(freeze(x) for x in v)
    return v


def rows(df: DataFrame, columns=None) -> Counter:
    """The rows of ``df`` as a multiset of tuples, lists as tuples."""
    cols = columns or df.columns
    return Counter(tuple(freeze(r[c]) for c in cols) for r in df.select(*cols).collect())


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
