"""Release years from free-form date text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelink.functions._col import as_col

# yyyy, yyyy-M or yyyy-M-d with one or two digits for month and day, padded by white space.
DATE_PATTERN = r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\s*$"


def release_year(c: "Column | str") -> Column:
    """The year of a date text in the form yyyy, yyyy-M or yyyy-M-d that is a real
    calendar date, else null. ``2001-02-30``, ``05/12/1999`` and ``TBA`` give null.

    The pattern check rejects what Spark's date cast would otherwise accept (trailing
    text after a space or 'T', signed or five-digit years); the cast then rejects
    impossible days."""
    text = as_col(c)
    return F.when(text.rlike(DATE_PATTERN), F.year(F.trim(text).try_cast("date")))
