"""Strict JSON validation and parsing.

Spark's JSON functions are lenient: they accept single quotes and ignore anything after the first
value. These expressions are stricter because streaming ingestion must detect malformed events.
"""

import json
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, pandas_udf, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WHITESPACE_PATTERN = r"[ \t\r\n]*"

_END_MARKER = "end_of_text"


def build_string_schema(fields: Iterable[str]) -> StructType:
    """Build an all-string schema so that no value is lost to a type mismatch."""
    return StructType([StructField(name, StringType()) for name in fields])


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, ignoring surrounding whitespace.

    The text is parsed as the first element of an array, followed by a sentinel containing the
    text's own hash, which the input cannot forge. The sentinel is the second element only if the
    text is a single value.
    """
    sentinel = xxhash64(text).cast("string")
    array_json = concat(
        lit("["), text, lit(f',{{"{_END_MARKER}":"'), sentinel, lit('"}]')
    )
    elements = from_json(
        array_json, ArrayType(build_string_schema([_END_MARKER])), STRICT_JSON
    )
    return text.rlike(rf"^{WHITESPACE_PATTERN}\{{") & get(elements, 1)[
        _END_MARKER
    ].eqNullSafe(sentinel)


def parse_string_fields(json_object: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of string fields. Missing fields are null."""
    return from_json(json_object, build_string_schema(fields), STRICT_JSON)


def embedded_objects(text: Column) -> Column:
    """Extract each object verbatim from a JSON array of objects or from concatenated objects.

    Any other input returns an empty array. This uses a pandas UDF because no built-in function
    reports where a JSON value ends; use it only on the few records that ``is_json_object`` rejects.
    The helpers are nested so they are serialized with the UDF and executors need not import the
    package.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def split_objects(payload: str, decoder: json.JSONDecoder) -> list[str]:
        body = payload.strip(" \t\r\n")
        is_array = body.startswith("[") and body.endswith("]")
        if is_array:
            body = body[1:-1].strip(" \t\r\n")
        separator = re.compile(
            f"{WHITESPACE_PATTERN},{WHITESPACE_PATTERN}"
            if is_array
            else WHITESPACE_PATTERN
        )
        objects, start = [], 0
        while body.startswith("{", start):
            try:
                _, end = decoder.raw_decode(body, start)
            except (ValueError, RecursionError):
                break
            objects.append(body[start:end])
            if end == len(body):
                return objects
            separator_match = separator.match(body, end)
            if separator_match is None:
                break
            start = separator_match.end()
        return []

    @pandas_udf(ArrayType(StringType()))
    def split_objects_udf(payloads: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=str)
        return payloads.map(lambda payload: split_objects(payload or "", decoder))

    return split_objects_udf(text)
