"""JSON parsing into VARIANT and typed lookups along dotted object paths.

A dotted path addresses object keys only: ``httpRequest.status`` means key
``httpRequest`` then key ``status``. A path through a non-object, or a missing
key, finds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_path(dotted: str) -> str:
    """Translate a dotted key path into a VARIANT path such as ``$['a']['b']``."""
    parts = dotted.split(".")
    for p in parts:
        if "'" in p or "\\" in p:
            raise ValueError(f"unsupported character in JSON path segment {p!r}")
    return "$" + "".join(f"['{p}']" for p in parts)


def wrap_exact(text: Column) -> Column:
    """Parse ``[text,<sentinel>]`` as a VARIANT array (see :func:`parse_exact`)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def exact_or_null(wrapped: Column, text: Column) -> Column:
    """``wrapped`` when it holds exactly the value and the sentinel of ``text``, else NULL."""
    ok = (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, wrapped)


def parse_exact(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value with nothing after it.

    Spark's JSON parser stops after the first complete value and ignores what
    follows, so the text is wrapped as ``[text,<sentinel>]``: it is one value
    only when that parses to exactly two elements and the second is the
    sentinel. The sentinel is a 64-bit hash of the text itself, which a line
    cannot contain by accident. Returns a VARIANT array whose element 0 is the
    value, or NULL.
    """
    return exact_or_null(wrap_exact(text), text)


def first_element(wrapped: Column) -> Column:
    """Element 0 of the array built by :func:`parse_exact`."""
    return F.try_variant_get(wrapped, "$[0]", "variant")


@dataclass(frozen=True)
class Fields:
    """The top-level fields of JSON objects, in a map column made by :func:`fields_of`.

    Lookups take it in place of the VARIANT. Many lookups in one object are faster that way, because each one
    in a VARIANT reads the object's keys anew.
    """

    column: Column


def fields_of(v: Column) -> Column:
    """The top-level fields of an object as a map from key to VARIANT."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def value_at(v: Column | Fields, dotted: str) -> Column:
    """The VARIANT found at a dotted path, or SQL NULL when the path is missing."""
    path = variant_path(dotted)
    if isinstance(v, Fields):
        first, nested, rest = dotted.partition(".")
        found = F.try_element_at(v.column, F.lit(first))
        return value_at(found, rest) if nested else found
    return F.try_variant_get(v, path, "variant")


def is_string(x: Column) -> Column:
    return F.schema_of_variant(x) == "STRING"


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")


def is_number(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    return kind.isin(*_NUMBER_TYPES) | F.startswith(kind, F.lit("DECIMAL"))


def string_at(v: Column | Fields, dotted: str, accept_numbers: bool = False) -> Column:
    """The text at a dotted path when the value there is a JSON string, else NULL.

    With ``accept_numbers`` a JSON number also counts, as its JSON text.
    """
    x = value_at(v, dotted)
    if accept_numbers:
        return F.when(is_string(x), F.try_variant_get(x, "$", "string")).when(is_number(x), F.to_json(x))
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def first_string(v: Column | Fields, paths: list[str], accept_numbers: bool = False) -> Column:
    """The first JSON string (or number, when accepted) found along ``paths``, in order."""
    if not paths:
        return F.lit(None).cast("string")
    return F.coalesce(*[string_at(v, p, accept_numbers) for p in paths])


def json_text_at(v: Column | Fields, dotted: str) -> Column:
    """Strings unquoted; numbers, booleans, objects, arrays and null as JSON text.

    A missing path gives SQL NULL, so callers can leave the key out.
    """
    x = value_at(v, dotted)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        is_string(x), F.try_variant_get(x, "$", "string")
    ).otherwise(F.to_json(x))
