"""Strict parsing and serialization of flat JSON records using only built-in expressions.

`from_json` alone is unsuitable for request bodies: it coerces numbers to strings, matches names case-sensitively
and ignores content after the first value. It is called directly only when a regex rules out these cases, which
covers most bodies. Otherwise, every string literal is first prefixed with `$` to distinguish strings from other
values after parsing, and the object must be followed by an unprefixed sentinel, which the input cannot forge.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowrelay.functions.evaluation import let

_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Patterns for JSON whitespace and for literals guaranteed to be valid for each supported type.
_SPACE = r"[ \t\r\n]*+"
_LITERAL_PATTERNS = {
    StringType(): r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    LongType(): r"-?(?:0|[1-9][0-9]{0,17})",
}
# Default values for null or missing fields.
_ZERO_VALUES = {StringType(): "", LongType(): 0}


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of long and string fields, returning null for invalid input.

    The input must be a single standard JSON object whose known fields are correctly typed or null. Name matching
    ignores ASCII case, duplicate keys use the last value, and unknown fields are ignored. Null and missing values
    default to 0 or an empty string.
    """
    for field in schema:
        if field.dataType not in _ZERO_VALUES:
            raise TypeError(
                f"{field.name} must be a string or a long, not {field.dataType.simpleString()}"
            )
    return F.when(
        text.rlike(_simple_object_pattern(schema)), _parse_simple(text, schema)
    ).otherwise(_parse_general(text, schema))


def render_record(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _simple_object_pattern(schema: StructType) -> str:
    """Build a regex for objects that contain only schema fields, with exact names and correctly typed values."""
    members = (
        f'"{re.escape(f.name)}"{_SPACE}:{_SPACE}(?:null|{_LITERAL_PATTERNS[f.dataType]})'
        for f in schema
    )
    member = f"{_SPACE}(?:{'|'.join(members)}){_SPACE}"
    return rf"\A{_SPACE}\{{{member}(?:,{member})*+\}}{_SPACE}\z"


def _parse_simple(text: Column, schema: StructType) -> Column:
    def fill_defaults(record: Column) -> Column:
        return F.struct(
            *(
                F.coalesce(record[f.name], F.lit(_ZERO_VALUES[f.dataType])).alias(
                    f.name
                )
                for f in schema
            )
        )

    return let(F.from_json(text, schema), fill_defaults)


def _parse_general(text: Column, schema: StructType) -> Column:
    prefixed = F.regexp_replace(text, _STRING_LITERAL, r'"\$$1"')
    wrapped = F.concat(F.lit('{"parts":['), prefixed, F.lit(',{"end":0}]}'))
    parsed = F.from_json(
        wrapped, "parts ARRAY<MAP<STRING, STRING>>, fault STRING", _STRICT_JSON_OPTIONS
    )

    def extract_record(wrapper: Column) -> Column:
        body = F.get(wrapper.parts, 0)
        sentinel = F.get(wrapper.parts, 1)
        is_single_object = (
            wrapper.fault.isNull()
            & body.isNotNull()
            & F.map_contains_key(sentinel, "end")
        )
        return F.when(
            is_single_object,
            F.struct(*(_field_value(F.map_entries(body), field) for field in schema)),
        )

    def null_on_type_mismatch(record: Column) -> Column:
        return F.when(
            reduce(and_, (record[name].isNotNull() for name in schema.names)), record
        )

    return let(let(parsed, extract_record), null_on_type_mismatch)


def _field_value(entries: Column, field: StructField) -> Column:
    """Return the last value whose `$`-prefixed key matches `field` ignoring ASCII case, or null on a type mismatch."""
    matches = F.filter(
        entries, lambda entry: entry.key.rlike(rf"(?i)\A\${re.escape(field.name)}\z")
    )

    def parse_token(token: Column) -> Column:
        if field.dataType == StringType():
            value = F.when(token.startswith("$"), F.substr(token, F.lit(2)))
        else:
            value = F.when(token.rlike(r"\A-?[0-9]+\z"), token).try_cast(field.dataType)
        return F.when(token.isNull(), _ZERO_VALUES[field.dataType]).otherwise(value)

    return let(F.try_element_at(matches, F.lit(-1)).value, parse_token).alias(
        field.name
    )
