"""String helpers for ASCII case folding and strict JSON object parsing."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, with_pushdown_barrier

# Disable non-standard JSON extensions that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_MARKER = f"end_{uuid.uuid4().hex[:12]}"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: str
) -> DataFrame:
    """Add ``text`` parsed as the struct type ``schema``; null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting the others. ``from_json`` ignores
    content after the first value, so the text is parsed as the first of two array elements, where
    trailing content causes an error or changes the length. The second element is a sentinel with a
    random field name, so input that closes the array itself cannot forge it.
    """
    sentinel_suffix = F.lit(f',{{"{_END_MARKER}":true}}]')
    wrapped = F.when(
        text.rlike(r"\A[ \t\r\n]*\{"), F.concat(F.lit("["), text, sentinel_suffix)
    )
    element_schema = schema.replace("struct<", f"struct<{_END_MARKER}: boolean, ", 1)
    parsed = F.from_json(wrapped, f"array<{element_schema}>", STRICT_JSON_OPTIONS)
    is_valid = (F.size("_elements") == 2) & F.get("_elements", 1)[_END_MARKER]
    return (
        with_pushdown_barrier(df, "_elements", parsed)
        .withColumn(
            col_name, F.when(is_valid, F.get("_elements", 0).dropFields(_END_MARKER))
        )
        .drop("_elements")
    )
