"""JSON text without leaving the JVM: strict objects, and the kinds of their values.

``from_json`` with string fields returns the text of a value but not whether
that value was written as a JSON number, a quoted string, ``null`` or a bare
``NaN`` token.  A variant keeps these kinds, so one parse into a variant tells
them for all keys.  Spark makes no variant of objects with bare ``NaN`` tokens
or repeated keys; for those, regular expressions recover the first characters
of a top-level value.
Inside a JSON string every double quote is escaped, so the pattern
``"key"\\s*:`` can only match an actual key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The first two characters of a value: enough to tell its JSON kind.
_TOKEN_HEAD = r"(.{1,2})"

# Text accepted as a decimal number: optional sign, digits with an optional
# fraction (or a leading-dot fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# An object or array that holds no other one.
_INNERMOST = r"""[{\[](?:[^{}\[\]"]++|"(?:[^"\\]++|\\.)*+")*+[}\]]"""

# Values nested deeper than this can hide keys from the regular expressions.
_NESTING = 3

# Kinds by the type that a variant gives a value; objects, arrays and booleans are "other".
_KIND_OF_TYPE = {
    "absent": "absent", "VOID": "null", "STRING": "text", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number",
}

# Key of an object that is put behind a text to see whether the parser got there.
_END = "_end_of_text"


def one_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct if it is exactly one JSON object, else NULL.

    The text is read as the first element of an array whose second element is
    a marker.  Cut text, trailing text, several objects and values of another
    kind don't leave exactly these two; white space around the object does.
    """
    element = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]'))
    parsed = F.from_json(framed, T.ArrayType(element), {"allowSingleQuotes": "false"})

    def sound(items: Column) -> Column:
        return (F.size(items) == 2) & items[0].isNotNull() & items[0][_END].isNull() & (items[1][_END] == "1")

    return F.get(F.get(F.filter(F.array(parsed), sound), 0), 0)


def json_token(line: Column | str, key: str) -> Column:
    """First two characters of the value of top-level ``key``: '' when absent."""
    c = F.col(line) if isinstance(line, str) else line
    inside = F.regexp_replace(c, r"^\s*\{", "")
    flat = inside
    for _ in range(_NESTING):
        flat = F.regexp_replace(flat, _INNERMOST, "#")
    flat = F.when(inside.rlike(r"[{\[]"), flat).otherwise(inside)
    return F.regexp_extract(flat, '"' + key + r'"\s*:\s*' + _TOKEN_HEAD, 1)


def token_kind(token: Column) -> Column:
    """Classify a value head as absent, null, nan, text, number or other."""
    return (
        F.when(token == "", F.lit("absent"))
        .when(token == "nu", F.lit("null"))
        .when(token.isin("Na", "+N", "-N"), F.lit("nan"))
        .when(token.startswith('"'), F.lit("text"))
        .when(token.rlike(r"^-?\d|^[+-]?I"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def value_kind(line: Column, parsed: Column, key: str) -> Column:
    """Kind of the value of top-level ``key``, named as by :func:`token_kind`.

    ``parsed`` is ``try_parse_json(line)``, in a column of its own so that all
    keys share one parse.
    """
    type_name = F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, f"$.{key}", "variant")), F.lit("absent"))
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_TYPE.items() for x in pair])
    known = F.coalesce(F.try_element_at(kinds, F.substring_index(type_name, "(", 1)), F.lit("other"))
    return F.when(parsed.isNotNull(), known).otherwise(token_kind(json_token(line, key)))


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` spells a decimal number."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
