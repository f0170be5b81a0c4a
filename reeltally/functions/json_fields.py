"""Extract the top-level fields of a JSON object and infer their types.

Spark's JSON readers are lenient: they read ``"7"`` as the number 7 and ignore text after the first value.
Validating a schemaless export requires detecting both, so each document is preprocessed before ``from_json``.
Every string, including field names, gets a one-character prefix. The document is then wrapped in an array and
followed by a sentinel object, which the parser reaches only if the document has no trailing content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

_STRING_PREFIX = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)("?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_fields(docs: DataFrame) -> DataFrame:
    """Add each ``doc``'s prefixed field ``names`` and its ``values``, both null unless it is one valid JSON object."""
    prefixed_doc = regexp_replace("doc", _JSON_STRING, f'"{_STRING_PREFIX}$1$2')
    wrapped = concat(lit("["), prefixed_doc, lit(',{"end":null}]'))
    parsed = docs.withColumn(
        "_objects",
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = (size("_objects") == 2) & map_contains_key(
        get("_objects", 1), "end"
    )
    fields = when(is_single_object, get("_objects", 0))
    # Reverse the arrays so that looking up a duplicate key returns its last value.
    arrays = {"names": reverse(map_keys(fields)), "values": reverse(map_values(fields))}
    return parsed.withColumns(arrays).drop("_objects")


def marked(name: str) -> Column:
    """Return a literal of the prefixed field name, as it appears in ``names``."""
    return lit(_STRING_PREFIX + name)


def strip_name_prefix(name: Column | str) -> Column:
    """Strip the prefix from an entry of ``names`` to recover the original field name."""
    return substr(name, lit(len(_STRING_PREFIX) + 1))


def get_field_value(prefixed_name: Column) -> Column:
    """Return a field's value as text from a ``with_fields`` row, or null if the field is missing or null."""
    return get("values", (array_position("names", prefixed_name) - 1).cast("int"))


def infer_json_type(value: Column) -> Column:
    """Classify as ``null``, ``string``, ``object``, ``array``, ``boolean``, ``integer`` or (non-integer) ``number``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )
