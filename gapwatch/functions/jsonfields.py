"""Typed access to fields of JSON text, using Spark's VARIANT type.

``from_json`` coerces a JSON number into a string field, so strict decoding
checks each field's JSON type with ``schema_of_variant`` first.  All helpers
return NULL for text that is not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names of JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Largest epoch-millisecond magnitude that still fits Spark's microsecond timestamps.
MAX_EPOCH_MILLIS = 9223372036854775


def with_list(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: comma-separated JSON values as an array of VARIANT; NULL unless the whole text is such a list.

    Spark's parser stops after the first complete value.  A hash of the text is
    therefore added as a last element: it is only found again when nothing
    before it ended the list early.  Where an object repeats a key, its last
    value counts; this is a setting of the session and stays on.

    Each text is parsed once: exploding a one-element array keeps the
    optimizer from repeating the parse wherever the result is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    once = F.explode(F.array(F.struct(F.try_variant_get(listed, "$", "array<variant>").alias("items"), mark.alias("mark"))))
    read = df.withColumn("_read", once)
    items = F.col("_read.items")
    complete = F.try_variant_get(F.element_at(items, -1), "$", "long") == F.col("_read.mark")
    return read.withColumn(name, F.when(complete, F.slice(items, F.lit(1), F.size(items) - 1))).drop("_read")


def with_document(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: JSON text as a VARIANT, NULL when the text is not exactly one JSON value."""
    items = F.col("_items")
    return with_list(df, text, "_items").withColumn(name, F.when(F.size(items) == 1, F.get(items, F.lit(0)))).drop("_items")


def json_type(doc: Column, path: str = "$") -> Column:
    """The JSON type at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null),
    OBJECT<...> or ARRAY<...>; NULL when the path is missing."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_object(doc: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(doc, path).startswith("OBJECT"), F.lit(False))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path) == "STRING", F.lit(False))


def is_number(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path).rlike(NUMBER_TYPES), F.lit(False))


def string_field(doc: Column, path: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(is_string(doc, path), F.try_variant_get(doc, path, "string"))


def long_field(doc: Column, path: str) -> Column:
    """A JSON number truncated toward zero to a 64-bit integer; NULL if absent, mistyped or out of range."""
    return F.when(is_number(doc, path), F.try_variant_get(doc, path, "bigint"))


def int_field(doc: Column, path: str) -> Column:
    """A JSON number truncated toward zero to a 32-bit integer; NULL if absent, mistyped or out of range."""
    return F.when(is_number(doc, path), F.try_variant_get(doc, path, "int"))


def millis_time_field(doc: Column, path: str) -> Column:
    """A JSON number read as epoch milliseconds (fraction dropped) into a timestamp."""
    ms = long_field(doc, path)
    return F.when(F.abs(ms) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def encode_with_nulls(struct: Column) -> Column:
    """JSON text of a struct that writes NULL fields as ``null`` instead of omitting them."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
