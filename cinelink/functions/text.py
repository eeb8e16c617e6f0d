"""Text keys: trimming, prefix and bracket removal, case folding and URL qualifiers.

Spark's ``trim`` removes only U+0020 spaces, which is the rule wanted here: tabs and
other white space are part of the value. ``lower`` follows Unicode rules without a locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelink.functions._col import as_col

# The prefix every title of the abstract dump starts with.
ARTICLE_TITLE_PREFIX = "Wikipedia:"

# A code point that Unicode reserves for a program's own use.
_SIGMA = "\uf8f0"
# A bracketed span: an opening bracket up to the next closing one.
_BRACKETED = r"\([^)]*\)"
# The text inside the first bracket pair.
_FIRST_BRACKETED = r"\(([^)]*)\)"


def trim_spaces(c: "Column | str") -> Column:
    """Remove leading and trailing U+0020 spaces; nulls stay null."""
    return F.trim(as_col(c))


def strip_prefix(c: "Column | str", prefix: str = ARTICLE_TITLE_PREFIX) -> Column:
    """Remove a leading ``prefix`` that is followed by at least one white-space character,
    together with all of that white space. Other titles are returned unchanged."""
    return F.regexp_replace(as_col(c), r"^\Q" + prefix + r"\E\s+", "")


def strip_parentheticals(c: "Column | str") -> Column:
    """Remove every span from '(' to the next ')', then trim spaces.

    ``A (x) B`` keeps both inner spaces, nested brackets leave the outer ')', and an
    unclosed '(' stays."""
    return F.trim(F.regexp_replace(as_col(c), _BRACKETED, ""))


def lowercase(c: "Column | str") -> Column:
    """Each character in Unicode lower case, without rules of a locale or of its place in a word:
    a capital sigma always becomes the plain small one, never the form that ends a word."""
    # A mark of its own, unused in text, keeps the letter out of such rules until the rest is lower-cased.
    return F.translate(F.lower(F.translate(as_col(c), "Σ", _SIGMA)), _SIGMA, "σ")


def title_key(c: "Column | str") -> Column:
    """The clean title key used to link films and articles: brackets removed, trimmed,
    lower-cased and trimmed again. Titles equal up to case give equal keys, so the two small
    forms of sigma count as one letter."""
    return F.trim(F.translate(lowercase(strip_parentheticals(c)), "ς", "σ"))


def url_qualifier(c: "Column | str") -> Column:
    """The text in the URL's first bracket pair, '' when there is none, null for a null URL.

    Percent-encoded brackets are not brackets; case is kept."""
    return F.regexp_extract(as_col(c), _FIRST_BRACKETED, 1)
