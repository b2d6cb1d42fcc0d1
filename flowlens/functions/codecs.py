"""CSV and JSON message codecs as column expressions.

A flow travels on a topic as one text message per row. Encoders turn a row
into that text; decoders turn text back into typed columns under a declared
schema. All of it runs as built-in Spark expressions (no Python per row).

CSV encoding writes the declared columns in order, comma separated, without
header, with a fixed null marker (``\\N``). Text fields that hold a comma,
a quote, a line break or leading or trailing white space are quoted, with
inner quotes doubled. Integers are plain decimals, doubles use Spark's
shortest exact literal (``NaN``, ``Infinity``, ``-Infinity`` included) and
timestamps are ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, so decoding under the
same schema and null marker gives the row back.

JSON encoding writes one object keyed by column name, omits null fields,
writes NaN and infinities as strings and timestamps as ISO 8601 text in UTC
with microseconds.

Decoding is permissive: a token that does not parse as its field's type, an
empty or missing token gives null for that field only, extra tokens are
ignored and timestamps are read as UTC. JSON binds fields by exact name.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

NULL_MARKER = "\\N"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
UTC = "UTC"

# Characters that force quoting of a CSV text field.
_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'


def _csv_text(col: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.when(col.rlike(_NEEDS_QUOTES) | (col == F.lit("")), quoted).otherwise(col)


def _csv_field(name: str, dtype, null_marker: str) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        text = _csv_text(col)
    elif isinstance(dtype, (IntegralType, FractionalType, DecimalType, BooleanType, DateType)):
        text = col.cast("string")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = F.to_csv(F.struct(col), {"timestampFormat": CSV_TIMESTAMP_FORMAT,
                                        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
                                        "timeZone": UTC})
    else:
        raise TypeError(f"column {name} of type {dtype.simpleString()} cannot be written as CSV")
    return F.when(col.isNull(), F.lit(null_marker)).otherwise(text)


def encode_csv(schema: StructType, null_marker: str = NULL_MARKER) -> Column:
    """One CSV line per row over the columns of ``schema``, in order."""
    return F.concat_ws(",", *[_csv_field(f.name, f.dataType, null_marker) for f in schema.fields])


def encode_json(columns: list[str]) -> Column:
    """One JSON object per row, keyed by the exact column names, in order."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]),
                     {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": UTC})


def csv_options(null_marker: str | None = None) -> dict[str, str]:
    opts = {"mode": "PERMISSIVE", "timeZone": UTC, "escape": '"'}
    if null_marker is not None:
        opts["nullValue"] = null_marker
    return opts


def nullable(schema: StructType) -> StructType:
    """The same fields, all nullable: decoding may always produce nulls.

    Required flags are a validation rule applied after decoding, not a
    property of the decoded columns.
    """
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def json_wire_schema(schema: StructType) -> StructType:
    """The schema JSON messages are first read under: text and timestamp fields as variants.

    A variant keeps the JSON type of its value. So a number in a text field
    can be told from text, and timestamps can come as text or as epoch
    milliseconds, with one parse of the message.
    """
    return StructType([
        StructField(f.name, VariantType() if isinstance(f.dataType, (StringType, TimestampType))
                    else f.dataType, True, f.metadata)
        for f in schema.fields])


def json_text(value: Column) -> Column:
    """A variant's text; null if it holds anything but a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))


def json_timestamp(value: Column) -> Column:
    """A variant that holds a timestamp, as an instant.

    Integers are epoch milliseconds; text is read by Spark's JSON timestamp
    parser in UTC; anything else is null.
    """
    parsed = F.from_json(F.to_json(F.struct(json_text(value).alias("t"))), "t timestamp",
                         {"mode": "PERMISSIVE", "timeZone": UTC})["t"]
    return (F.when(F.schema_of_variant(value) == "BIGINT",
                   F.timestamp_millis(F.try_variant_get(value, "$", "bigint")))
            .otherwise(parsed))


def decode_csv(text: Column | str, schema: StructType, null_marker: str | None = None) -> Column:
    """Struct of the declared fields, bound to CSV tokens by position."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_csv(text, nullable(schema).toDDL(), csv_options(null_marker))


def decode_json(text: Column | str, schema: StructType) -> Column:
    """Struct of the declared fields bound to JSON keys by exact name, under the wire schema.

    The text is read as an element of an array that ends with a mark: an object
    with a hash of the text. The parser stops where the array ends, so only text
    that is one JSON object is followed by its mark; any other text, such as an
    object with more characters after it, gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = next(name for name in map("_end{}".format, itertools.count()) if name not in schema.names)
    wire = json_wire_schema(schema).add(mark, "string")
    seal = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{mark}":"'), seal, F.lit('"}]')),
                         ArrayType(wire), {"mode": "PERMISSIVE", "timeZone": UTC})
    return F.element_at(F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (found[1][mark] == seal), found[0].dropFields(mark))), 1)


def typed_json_field(value: Column, dtype) -> Column:
    """A field of a JSON-decoded struct in its declared type."""
    if isinstance(dtype, TimestampType):
        return json_timestamp(value)
    return json_text(value) if isinstance(dtype, StringType) else value


def unpack_csv(df: DataFrame, text: Column | str, schema: StructType, keep: list[str],
               null_marker: str | None = None) -> DataFrame:
    """``keep`` columns and the declared fields decoded from CSV text."""
    return unpack(df, decode_csv(text, schema, null_marker), keep)


def unpack_json(df: DataFrame, text: Column | str, schema: StructType,
                keep: list[str]) -> DataFrame:
    """``keep`` columns and the declared fields decoded from JSON text, typed."""
    wide = unpack(df, decode_json(text, schema), keep)
    return wide.select(*keep, *[typed_json_field(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                                for f in schema.fields])


def payload_text(value: Column | str) -> Column:
    """A binary payload as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def unpack(df: DataFrame, decoded: Column, keep: list[str]) -> DataFrame:
    """Flatten a decoded struct into columns next to ``keep``.

    The struct goes through a generator (``inline`` of a one-element array),
    so the message is parsed once per row even when later filters read many
    of its fields.
    """
    return df.select(*keep, F.inline(F.array(decoded)))
