"""SQL builders for parsing valid JSON that exceeds the limits of Spark's parser.

Spark limits nesting to 1,000 levels and keys to 50,000 characters. JSON beyond those limits is
split on its top-level commas and each item is parsed separately. An item that still fails to parse
is replaced with a *placeholder* of the same type: an array or object holding the hex-encoded text.

The builders take and return SQL strings, which are much cheaper to compose than Column trees.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, split, to_json, transform, unhex, when

_NO_LIMIT = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

_SPACE = r"[ \t\r\n]*+"
_HEX_PLACEHOLDER_PREFIX = "~reelgauge-json-as-hex~"


def parse_variant_sql(text: str) -> str:
    """Build SQL to parse JSON as a variant with no string length limit, or null on failure."""
    return f"from_json({text}, 'variant', {_options()})"


def split_top_level_items_sql(text: str, bracket: str) -> str:
    """Build SQL to split a JSON object or array of any size and depth into raw top-level items.

    The result is null unless the text is exactly one valid JSON value starting with ``bracket``.
    """
    # The parser validates skipped fields without recursion, and blanking out the strings keeps
    # keys under the length limit.
    blanked_json = rf"""regexp_replace({text}, r'\G([^"]*+){JSON_STRING}', '$1""')"""
    wrapped_json = f"""concat('{{"skipped":[', {blanked_json}, '],"reached":true}}')"""
    validation = f"from_json({wrapped_json}, 'reached boolean', {_options(maxNestingDepth=_NO_LIMIT)})"
    tokens = rf"""regexp_extract_all({text}, r'\G(?:{JSON_STRING}|[^"\[\]{{}},]++)*+[^"]', 0)"""
    # Each token ends in a bracket or a comma. Only the last one may end outside the outer brackets.
    items = """aggregate(
        transform(pieces, (piece, place) -> struct(place + 1 AS number,
            decode(right(piece, 1), ',', 0, '[', 1, '{', 1, -1) AS step)),
        struct(0 AS depth, 0 AS outside, array(1) AS ends),
        (seen, piece) -> struct(
            seen.depth + piece.step AS depth,
            seen.outside + int(seen.depth + piece.step < 1) AS outside,
            IF(seen.depth = 1 AND piece.step < 1, seen.ends || array(piece.number), seen.ends)
                AS ends),
        seen -> IF(seen.outside = 1, transform(slice(seen.ends, 2, size(seen.ends)), (stop, at) ->
            array_join(slice(pieces, seen.ends[at] + 1, stop - seen.ends[at]), '')), NULL))"""
    trimmed_items = (
        rf"transform({items}, item -> regexp_replace(item, r'.\z|\A{_SPACE}', ''))"
    )
    return rf"""IF({text} RLIKE r'\A{_SPACE}\{bracket}' AND {validation}.reached,
        {_let("pieces", tokens, f"array_remove({trimmed_items}, '')")}, NULL)"""


def parse_object_sql(text: str) -> str:
    """Build SQL to parse a JSON object of any depth as a map of variants, or null if invalid.

    Duplicate keys resolve to the last value.
    """
    key = parse_variant_sql(f"regexp_extract(member, r'{JSON_STRING}', 0)")
    raw_value = rf"regexp_replace(member, r'\A{JSON_STRING}{_SPACE}:{_SPACE}', '')"
    parsed_value = f"""coalesce({parse_variant_sql("value")}, IF(startswith(value, '['),
        to_variant_object(array('{_HEX_PLACEHOLDER_PREFIX}' || hex(value) || '{_HEX_PLACEHOLDER_PREFIX}')),
        to_variant_object(map('{_HEX_PLACEHOLDER_PREFIX}', hex(value) || '{_HEX_PLACEHOLDER_PREFIX}'))))"""
    entries = f"""transform(reverse({split_top_level_items_sql(text, "{")}),
        member -> struct(string({key}) AS key, {_let("value", raw_value, parsed_value)} AS value))"""
    deduplicated_entries = """transform(sort_array(array_distinct(names)),
        name -> element_at(entries, int(array_position(names, name))))"""
    return _let(
        "entries",
        entries,
        f"map_from_entries({_let('names', 'entries.key', deduplicated_entries)})",
    )


def serialize_json(value: Column) -> Column:
    """Serialize a record or variant as compact JSON, restoring each placeholder's original text."""
    parts = split(
        to_json(value),
        rf'\["{_HEX_PLACEHOLDER_PREFIX}|\{{"{_HEX_PLACEHOLDER_PREFIX}":"|{_HEX_PLACEHOLDER_PREFIX}"[\]}}]',
    )

    def decode_part(part: Column, index: Column) -> Column:
        return when(index % 2 == 1, unhex(part).cast("string")).otherwise(part)

    return array_join(transform(parts, decode_part), "")


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _options(**overrides: str) -> str:
    pairs = (
        f"'{key}', '{value}'"
        for key, value in {**STRICT_JSON_OPTIONS, **overrides}.items()
    )
    return f"map({', '.join(pairs)})"
