from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: "Column | str") -> Column:
    """Accept a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)
