"""Column functions for semi-structured records stored as ``map<string, variant>``.

A map preserves what an inferred struct would lose: keys that differ only by case, and the
difference between an absent key (SQL null) and a key whose value is JSON null (a variant null).
Variant values preserve the distinction between a string and a list.
"""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    create_map,
    is_variant_null,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    schema_of_variant,
    size,
    substring_index,
    to_variant_object,
    when,
)

from reelgauge.functions.expressions import let

RECORD_TYPE = "map<string, variant>"

_VARIANT_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "string",
    "ARRAY": "list",
    "OBJECT": "object",
    "BOOLEAN": "boolean",
}


def has_any_key(record: Column, keys: Iterable[str]) -> Column:
    """Check whether the record contains any of the keys, regardless of value."""
    return functools.reduce(
        operator.or_, (map_contains_key(record, key) for key in keys)
    )


def first_present_key(record: Column, keys: Sequence[str]) -> Column:
    """Return the first of ``keys`` present in the record, or null if none is."""
    return coalesce(*(when(map_contains_key(record, key), key) for key in keys))


def first_present_value(record: Column, keys: Sequence[str]) -> Column:
    """Return the value for the first of ``keys`` present in the record, even if it is JSON null."""
    return coalesce(*(record[key] for key in keys))


def drop_keys(record: Column, keys: Sequence[str]) -> Column:
    """Remove the given keys from the record."""
    return map_filter(record, lambda key, _: ~key.isin(*keys))


def with_field(record: Column, key: str, value: Column) -> Column:
    """Add or replace a field in the record."""
    return map_concat(drop_keys(record, [key]), create_map(lit(key), value))


def nest_keys(record: Column, keys: Sequence[str], parent_key: str) -> Column:
    """Move ``keys`` into a nested object under ``parent_key``. No-op if none is present."""

    def nest_fields(fields: Column) -> Column:
        nested_record = with_field(
            drop_keys(record, keys), parent_key, to_variant_object(fields)
        )
        return when(size(fields) > 0, nested_record).otherwise(record)

    return let(map_filter(record, lambda key, _: key.isin(*keys)), nest_fields)


def merge_aliases(record: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Coalesce each field's aliases, listed in priority order, into its canonical key."""
    canonical_fields = map_from_arrays(
        lit(list(aliases)),
        array(*(first_present_value(record, keys) for keys in aliases.values())),
    )
    keys_to_drop = sorted(
        {*aliases, *(key for keys in aliases.values() for key in keys)}
    )
    return map_concat(
        drop_keys(record, keys_to_drop),
        map_filter(canonical_fields, lambda _, value: value.isNotNull()),
    )


def is_missing(value: Column) -> Column:
    """Check whether a value is absent (SQL null) or JSON null."""
    return value.isNull() | is_variant_null(value)


def value_kind(value: Column) -> Column:
    """Return 'null', 'string', 'list', 'object', 'boolean' or 'number', or SQL null if absent."""
    type_names = map_from_arrays(
        lit(list(_VARIANT_TYPE_NAMES)), lit(list(_VARIANT_TYPE_NAMES.values()))
    )
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return when(isnotnull(value), coalesce(type_names[variant_type], lit("number")))


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_strings(value: Column) -> Column:
    """Convert a string or a list of strings to ``array<string>``. Return null for other values."""
    schema = schema_of_variant(value)
    items = value.try_cast("array<string>")
    # The variant schema does not reveal null elements, so check for them explicitly.
    has_no_nulls = size(array_compact(items)) == size(items)
    is_string_list = schema.isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_nulls
    return when(is_string_list, items).when(
        schema == "STRING", array(value.cast("string"))
    )


def as_text(value: Column) -> Column:
    """Return a string unchanged, a list of strings joined with spaces, or null for other values."""
    return array_join(as_strings(value), " ")
