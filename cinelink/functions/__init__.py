"""Column expressions. Every function maps Columns to a Column and stays inside the JVM."""

from cinelink.functions.amounts import (
    finite_amount,
    guarded_ratio,
    ratio_of_sums,
    read_number,
)
from cinelink.functions.dates import release_year
from cinelink.functions.lists import ID_NAME_LIST, json_names, parse_json_list, pluck_field
from cinelink.functions.scoring import expected_qualifier, match_score
from cinelink.functions.text import (
    ARTICLE_TITLE_PREFIX,
    lowercase,
    strip_parentheticals,
    strip_prefix,
    title_key,
    trim_spaces,
    url_qualifier,
)

__all__ = [
    "ARTICLE_TITLE_PREFIX",
    "ID_NAME_LIST",
    "expected_qualifier",
    "finite_amount",
    "guarded_ratio",
    "json_names",
    "lowercase",
    "match_score",
    "parse_json_list",
    "pluck_field",
    "ratio_of_sums",
    "read_number",
    "release_year",
    "strip_parentheticals",
    "strip_prefix",
    "title_key",
    "trim_spaces",
    "url_qualifier",
]
