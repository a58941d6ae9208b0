"""Decoding of rate payloads with built-in JSON expressions.

A payload body is expected to be one JSON object with a ``rates`` member
mapping ``YYYY-MM-DD`` day keys to objects of ``CODE: number``. The body is
decoded level by level as maps of raw JSON text, so that each level can be
checked on its own and a repeated key can be resolved to its last value, the
way a JSON object is read in most languages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

def last_wins(entries: Column) -> Column:
    """Keep, for each key of an array of map entries, only its last entry.

    Spark's JSON reader keeps every entry of a repeated key; this keeps the
    order of the survivors and drops the earlier copies. Pass a column or a
    struct field, not an expression: the array is referenced per element.
    Only an array that does repeat a key has its entries compared with each other.
    """
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.when(F.size(F.array_distinct(entries["key"])) == F.size(entries), entries).otherwise(last_only)


# Standard JSON only: the reader would also take single quotes and bare NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_entries(text: Column, value_type: str = "STRING") -> Column:
    """Entries of a JSON object as (key, value) in body order, repeats kept.

    Values are raw JSON text for ``STRING``; for ``DOUBLE`` the result is
    null when any value is neither a JSON number nor null. Null when the
    text is not a JSON object.
    """
    return F.map_entries(F.from_json(text, f"MAP<STRING, {value_type}>", STRICT_JSON))


def document_entries(text: Column) -> Column:
    """Entries of a text that is exactly one JSON object, else null or without an ``end`` entry.

    The reader stops after the first value, so the text is read as a member of an
    object whose last member is ``end``: anything after the text hides it. A string
    that spells an object, which the next level could not tell from one, gets a
    leading underscore.
    """
    marked = F.regexp_replace(text, r"(:\s*\")(?=(?:\s|\\[ntr])*(?:\{|\\u007[bB]))", "$1_")
    wrapped = F.concat(F.lit('{"document":'), marked, F.lit(',"end":{}}'))
    return F.map_entries(F.from_json(wrapped, "MAP<STRING, MAP<STRING, STRING>>", STRICT_JSON))


def spelled_entries(text: Column) -> Column:
    """Entries of a JSON object without blanks, as text; strings keep a leading underscore, so only numbers look like ones."""
    return object_entries(F.regexp_replace(text, r'(?<=":)"(?!:)', '"_'))


def strict_date(text: Column) -> Column:
    """The date named by exact ``YYYY-MM-DD`` text, else null.

    No trimming: ' 2024-05-06', '2020-02-30', '2019', '2024/05/06' and ''
    all give null. The pattern leaves the cast, which is much faster than parsing
    by a format, only one form to read.
    """
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
