"""Parsing of the catalogue's nested columns, such as ``[{'id': 501, 'name': 'Drama'}]``.

Values are Python literals, not JSON: strings use single or double quotes, and null is ``None``.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from reelgauge.plans.catalogue.clean import filter_valid_rows
from reelgauge.session import run_concurrently
from reelgauge.sources.warehouse import LoadReport, Warehouse

# Maps each nested column to the key that holds the code of its entries.
CODE_KEYS = {
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
    "belongs_to_collection": "id",
}
UNPARSEABLE_CELLS_TABLE = "unreadable_nested_cells"

_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_VALUE_PATTERN = rf"(?:{_STRING_PATTERN}|[+-]?[0-9]++|None)"
_PAIR_PATTERN = rf"\s*+{_STRING_PATTERN}\s*+:\s*+{_VALUE_PATTERN}\s*+"
_ENTRY_PATTERN = rf"\s*+\{{(?:{_PAIR_PATTERN}(?:,{_PAIR_PATTERN})*+|\s*+)\}}\s*+"
_EMPTY_PATTERN = r"\s*+(?:\[\s*+\]\s*+)?"


def load_nested_tables(
    catalogue_df: DataFrame, warehouse: Warehouse
) -> list[LoadReport]:
    """Overwrite one table per nested column, named after it, and a table of unparseable cells.

    Adult and corrupt rows are excluded. Each entry becomes a row with ``row_no``, ``field``,
    ``pos``, ``entry_code`` and ``entry_name``.
    """
    valid_df = filter_valid_rows(catalogue_df)
    cells_df = valid_df.unpivot("row_no", list(CODE_KEYS), "field", "cell_text")
    unparseable_df = cells_df.filter(~_is_parseable(col("field"), col("cell_text")))
    tables = {field: _explode_entries(valid_df, field) for field in CODE_KEYS}
    tables[UNPARSEABLE_CELLS_TABLE] = unparseable_df
    writes = (
        functools.partial(warehouse.replace, name, df) for name, df in tables.items()
    )
    return run_concurrently(warehouse.spark, *writes)


def _is_parseable(field: Column, text: Column) -> Column:
    dict_pattern = _ENTRY_PATTERN
    list_pattern = rf"\s*+\[{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+\]\s*+"
    is_dict, is_list = (
        text.rlike(rf"\A(?:{pattern}|{_EMPTY_PATTERN})\z")
        for pattern in (dict_pattern, list_pattern)
    )
    return when(field == "belongs_to_collection", is_dict).otherwise(is_list)


def _explode_entries(df: DataFrame, field: str) -> DataFrame:
    entries = posexplode(regexp_extract_all(field, lit(_ENTRY_PATTERN), 0)).alias(
        "pos", "entry"
    )
    return (
        df.filter(_is_parseable(lit(field), col(field)))
        .select("row_no", lit(field).alias("field"), entries)
        .withColumns(
            {"entry_code": _value(CODE_KEYS[field]), "entry_name": _value("name")}
        )
        .drop("entry")
    )


def _value(key: str) -> Column:
    """Extract the value for ``key``, skipping whole pairs to avoid matching inside a string."""
    key_pattern = rf"""\s*+(?:'{key}'|"{key}")"""
    preceding_pairs = rf"\A\s*+\{{(?:(?!{key_pattern}){_PAIR_PATTERN},)*+"
    raw_value = regexp_extract(
        "entry", rf"{preceding_pairs}{key_pattern}\s*:\s*({_VALUE_PATTERN})", 1
    )
    return when(
        ~raw_value.isin("", "None"), regexp_replace(raw_value, r"""\A['"]|['"]\z""", "")
    )
