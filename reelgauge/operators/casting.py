"""Cast string columns to numeric and date types.

``types`` maps each column name to 'bigint', 'double' or 'date'. Leading and trailing spaces are
ignored. Nulls and empty strings are treated as missing values, never as cast failures.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, raise_error, trim, when

from reelgauge.functions.dates import iso_date
from reelgauge.functions.numbers import decimal_number, whole_number
from reelgauge.operators.rows import with_columns_once

_PARSERS = {
    "bigint": whole_number,
    "double": decimal_number,
    "date": lambda text: iso_date(trim(text)),
}


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns, replacing malformed values with null."""
    return df.withColumns(_cast_expressions(types))


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns, failing any action that reads a row with a malformed value.

    Validation is implemented as a filter, so it still runs if the column is pruned downstream.
    Rows filtered out upstream are never validated.
    """
    typed_cols = {
        f"_typed_{name}": value for name, value in _cast_expressions(types).items()
    }
    validated_df = with_columns_once(df, **typed_cols)
    for name, data_type in types.items():
        message = concat(
            lit(f"column {name} holds text that is no {data_type}: "), name
        )
        cast_failed = _is_cast_failure(col(name), col(f"_typed_{name}"))
        validated_df = validated_df.filter(
            when(cast_failed, raise_error(message)).otherwise(True)
        )
    return validated_df.withColumns(
        {name: col(f"_typed_{name}") for name in types}
    ).drop(*typed_cols)


def find_cast_failures(
    df: DataFrame, types: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``column_name`` and ``raw_text`` for each malformed value."""
    malformed_cols = (
        when(_is_cast_failure(col(name), value), col(name)).alias(name)
        for name, value in _cast_expressions(types).items()
    )
    unpivoted_df = df.select(*keep, *malformed_cols).unpivot(
        list(keep), list(types), "column_name", "raw_text"
    )
    return unpivoted_df.filter(isnotnull("raw_text"))


def _cast_expressions(types: Mapping[str, str]) -> dict[str, Column]:
    return {name: _PARSERS[data_type](col(name)) for name, data_type in types.items()}


def _is_cast_failure(raw_text: Column, parsed_value: Column) -> Column:
    return parsed_value.isNull() & (trim(raw_text) != "")
