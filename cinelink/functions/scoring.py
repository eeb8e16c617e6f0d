"""How well an article's URL qualifier fits a film."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelink.functions._col import as_col

# The qualifier an article about any film carries.
FILM_QUALIFIER = "film"
# Suffix of the year-qualified form, e.g. 1995_film.
YEAR_QUALIFIER_SUFFIX = "_film"


def expected_qualifier(year: "Column | str") -> Column:
    """``<year>_film``, or null for a null year."""
    return F.concat(as_col(year).cast("string"), F.lit(YEAR_QUALIFIER_SUFFIX))


def match_score(url_type: "Column | str", year: "Column | str") -> Column:
    """2 when the qualifier is ``<year>_film``, 1 when it is exactly ``film``, else 0.

    Case-sensitive; a null year can score at most 1."""
    q = as_col(url_type)
    return (
        F.when(q == expected_qualifier(year), F.lit(2))
        .when(q == F.lit(FILM_QUALIFIER), F.lit(1))
        .otherwise(F.lit(0))
    )
