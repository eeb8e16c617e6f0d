"""Lists embedded in text as Python literals, such as ``[{'id': 18, 'name': 'Drama'}]``.

They are read with Spark's JSON parser allowing single quotes, which also reads either key
order and a bare object as a one-item list. ``None``, escaped ``\\xa0`` and other junk give a
null list; a missing field or an id that is not an integer gives a null field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelink.functions._col import as_col

# The element type of the catalogue's genre and company lists.
ID_NAME_LIST = "array<struct<id:int,name:string>>"

_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def parse_json_list(c: "Column | str", schema: str = ID_NAME_LIST) -> Column:
    """Parse list text into an array of records; text that goes on after the list gives null.

    The parser stops at the end of a value, so the text is also read in two frames: as a field
    of an object that has another field after it, and as the only item of an array. Text after
    the list breaks one of them: a further field leaves the array, a bracket closes it early."""
    text = as_col(c)

    def read(kind: str) -> Column:
        field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), f"v {kind}, end int", _JSON_OPTIONS)
        item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", _JSON_OPTIONS)
        return F.when((field["end"] == 1) & (F.size(item) == 1), field["v"])

    item = read(schema.removeprefix("array<").removesuffix(">"))
    return F.when(text.rlike(r"^\s*\{"), F.when(item.isNotNull(), F.array(item))).otherwise(read(schema))


def pluck_field(c: "Column | str", field: str) -> Column:
    """Take ``field`` from every element of an array of records, keeping order, repeats
    and null elements."""
    return as_col(c).getField(field)


def json_names(c: "Column | str", schema: str = ID_NAME_LIST) -> Column:
    """The ``name`` of every item of a list text."""
    return pluck_field(parse_json_list(c, schema), "name")
