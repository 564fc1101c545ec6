"""Strict JSON parsing with Spark's built-in parser.

``from_json`` ignores trailing content after the first value, so it would accept ``{"a": 1} oops``.
To detect this, the text is wrapped in a two-element array whose second element is a sentinel derived
from the text's hash. The sentinel is parsed at index 1 only if the text is a single complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.values import as_column, first_match, let
from skyledger.schemas import LONG, columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_STRING_OR_FLAT_ARRAY = (
    rf'(")({_REST_OF_STRING})|(\[)(?:[^"\[\]]++|"{_REST_OF_STRING})*+(\])'
)


def _seal(text: Column) -> Column:
    return F.concat(F.lit('{"_seal":'), F.xxhash64(text).cast("string"), F.lit("}"))


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]"))


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value. Never returns null."""
    text = as_column(text)
    return F.get(
        F.from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_seal(text))


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one JSON object.

    Fields that cannot be parsed as their schema type are set to null; the other fields are kept.
    """
    text = as_column(text)
    parsed = F.from_json(
        _wrap_with_sentinel(text),
        ArrayType(columns(schema, _seal=LONG)),
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_unwrap(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)["_seal"] == F.xxhash64(text),
            F.get(pair, 0).dropFields("_seal"),
        )

    return let(parsed, validate_and_unwrap)


def is_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object."""
    return parse_object(text, columns(_unused=LONG)).isNotNull()


def to_json_skeleton(text: Column | str) -> Column:
    """Empty the innermost arrays of valid JSON and prefix every string with a space.

    Arrays account for most of a payload's size. The prefix distinguishes ``"1"`` from ``1`` once both are parsed as strings.
    """
    return F.regexp_replace(text, _STRING_OR_FLAT_ARRAY, "$1 $2$3$4")


def object_fields(skeleton: Column) -> Column:
    """Return the fields of a ``to_json_skeleton`` object as an array of (``name``, ``json_type``, ``text``) structs.

    Duplicate keys keep their last value. The ``text`` of a nested object can be passed back in to get its fields.
    """

    def to_field_struct(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        type_conditions = {
            "null": first_char.isNull(),
            "object": first_char == "{",
            "array": first_char == "[",
            "string": first_char == " ",
            "boolean": first_char.isin("t", "f"),
        }
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            first_match(type_conditions, "number").alias("json_type"),
            entry["value"].alias("text"),
        )

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        deduplicated = F.filter(
            reversed_entries,
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
        ).otherwise(reversed_entries)

    entries = F.map_entries(
        F.from_json(skeleton, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(let(F.reverse(entries), deduplicate_keys), to_field_struct)
