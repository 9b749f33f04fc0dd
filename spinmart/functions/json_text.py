"""Strict parsing of JSON lines with Spark's built-in parser.

By default, the parser turns a quoted "39" or a malformed string into null, accepts single quotes
and ignores trailing content after the first object. A load must detect all of these, so values
are read as text and converted here.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_KEY = "seal of the line"

_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_EXCEEDS_DOUBLE_PRECISION = r"-?[0-9.]{17}"
# Matches parser output for a decimal, an overflow or -0, or an array or object that may hold one.
_MAYBE_REFORMATTED = r'(?md)^(?:-?[0-9]++\.[0-9E-]++$|"-?Infinity"$|0$|[\[{])'

_TEXT_TO_DOUBLE = rf"""
    CASE WHEN text RLIKE r'\A{_NUMBER}\z' AND abs(try_cast(text AS double)) < double('inf')
         THEN try_cast(text AS double)
    END
"""
# A value is an integer if rounding preserves its significant digits. The preceding range check
# keeps extreme exponents out of decimal arithmetic.
_DIGITS = "btrim(regexp_replace(text, '[eE].*|[-.]', ''), '0')"
_ROUNDED = "try_cast(try_cast(text AS decimal(38, 0)) AS bigint)"
_TEXT_TO_BIGINT = rf"""
    CASE WHEN text RLIKE r'\A{_INTEGER}\z' THEN try_cast(text AS bigint)
         WHEN text NOT RLIKE r'\A{_NUMBER}\z' THEN NULL
         WHEN {_DIGITS} = '' THEN 0
         WHEN abs(try_cast(text AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
         WHEN btrim(string({_ROUNDED}), '-0') = {_DIGITS} THEN {_ROUNDED}
    END
"""


def _bind_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Return `function(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _parse_single_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line that is exactly one JSON object, returning null for any other line.

    The line is wrapped in an array between two sentinel objects that contain its hash. They appear
    at the expected positions only if the parser consumed the entire line as a single value.
    """
    envelope_schema = (
        StructType().add("items", ArrayType(schema)).add("damaged", StringType())
    )

    def parse(text: Column) -> Column:
        text_hash = F.xxhash64(text).cast("string")
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL_KEY}":"'), text_hash, F.lit('"}'))
        comma = F.lit(",")
        wrapped = F.concat(
            F.lit('{"items":['), sentinel, comma, text, comma, sentinel, F.lit("]}")
        )
        parsed = F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
        return F.when(
            text.isNotNull(),
            _bind_once(lambda envelope: _strip_sentinels(envelope, text_hash), parsed),
        )

    return _bind_once(parse, line)


def _strip_sentinels(parsed: Column, text_hash: Column) -> Column:
    first, payload, last = (F.get(parsed["items"], i) for i in range(3))
    sentinels_match = (first[_SENTINEL_KEY] == text_hash) & (
        last[_SENTINEL_KEY] == text_hash
    )
    return F.when(parsed["damaged"].isNull() & sentinels_match, payload)


def extract_values(line: Column, keys: Sequence[str]) -> Column:
    """Extract the values of distinct top-level `keys` as text into struct fields v0, v1, etc.

    Keys are case-sensitive, and duplicate keys use the last value. Strings are decoded and other
    values are returned as JSON text. The struct is null unless the line is exactly one object.
    """
    keyed_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    positional_schema = StructType(
        [StructField(f"v{i}", StringType()) for i in range(len(keyed_schema))]
    )
    return _parse_single_object(line, keyed_schema).cast(positional_schema)


def extract_exact_values(
    line: Column, keys: Sequence[str], text_keys: Collection[str]
) -> Column:
    """Like `extract_values`, but preserve precision and keep numbers under `text_keys` verbatim.

    The parser reads an unquoted decimal as a double, which would round 9007199254740993.0, drop
    the fraction of 1608839047201.00001 and turn the title 1.50 into 1.5. The few lines that may be
    affected are reparsed with their numbers quoted and prefixed with a marker.
    """
    fields = [f"v{i}" for i in range(len(keys) + 1)]
    marker = F.concat(F.lit("number "), F.hex(F.xxhash64(line)), F.lit(" "))
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)({_NUMBER})'
    marked_line = F.regexp_replace(
        line, next_number_pattern, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    nested_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]*)"'))

    def strip_markers(values: Column) -> Column:
        texts = F.transform(
            F.array(*(values[field] for field in fields)),
            lambda text: F.replace(
                F.regexp_replace(text, nested_number_pattern, "$1"), marker
            ),
        )
        return _bind_once(
            lambda arr: F.struct(
                *(arr[i].alias(name) for i, name in enumerate(fields))
            ),
            texts,
        )

    def reparse_if_needed(values: Column) -> Column:
        texts = F.concat_ws("\n", *(values[f"v{keys.index(key)}"] for key in text_keys))
        needs_reparse = texts.rlike(_MAYBE_REFORMATTED) | line.rlike(
            rf":\s*{_EXCEEDS_DOUBLE_PRECISION}"
        )
        reparsed = _bind_once(strip_markers, extract_values(marked_line, keys))
        return F.when(values.isNotNull() & needs_reparse, reparsed).otherwise(values)

    return _bind_once(reparse_if_needed, extract_values(line, keys))


def explode_top_level_keys(lines: DataFrame, line: Column) -> DataFrame:
    """Return one row per line and top-level key, with its `json_key` and its value's `json_type`.

    Duplicate keys use the last value. A line that is not exactly one object produces no rows.
    """
    # Prefix every string with a marker to distinguish "1" from 1 after both are read as text.
    marked_line = F.regexp_replace(line, f'"({_STRING_BODY})"', '"s$1"')
    entries = F.map_entries(
        _parse_single_object(marked_line, MapType(StringType(), StringType()))
    )
    first_char = F.substring("_entry.value", 1, 1)
    json_type = (
        F.when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        lines.withColumn("_entry", F.explode(_bind_once(_deduplicate_keys, entries)))
        .withColumns(
            {"json_key": F.substr("_entry.key", F.lit(2)), "json_type": json_type}
        )
        .drop("_entry")
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    count = F.array_size(entries)
    last_entries = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) == count - i,
    )
    return F.when(F.array_size(F.array_distinct(keys)) == count, entries).otherwise(
        last_entries
    )


def to_number(column: str, data_type: DataType) -> Column:
    """Convert JSON number text to `data_type`, or null if it is invalid or does not fit the type.

    Integer types accept any notation for a whole number: 12, 12.0 and 1.2E1, but not 12.5.
    """
    cast_sql = _TEXT_TO_DOUBLE if data_type == DoubleType() else _TEXT_TO_BIGINT
    # The lambda keeps the expression out of Spark's codegen. If inlined, the conversions for a full
    # line produce a method too large for the JVM to JIT-compile, which halves load throughput.
    return F.expr(f"transform(array({column}), text -> {cast_sql})[0]").try_cast(
        data_type
    )
