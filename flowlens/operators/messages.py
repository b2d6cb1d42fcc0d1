"""Decoding, validating and quarantining topic records.

A topic record carries ``topic, partition, offset`` (its position, the key
of every output here), a producer ``timestamp`` and a binary ``value`` with
one flow as CSV or JSON text. Records are decoded under the topic's schema
document; nothing is dropped while decoding. Validation then keeps records
whose required fields are present and lists every other record with the
first reason it cannot be scored, so no record disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions import codecs
from flowlens.functions.checks import all_present, all_usable

POSITION = ["topic", "partition", "offset"]
FORMATS = ("csv", "json")


def unpack_text(df: DataFrame, fmt: str, schema: StructType, keep: list[str],
                null_marker: str | None = None) -> DataFrame:
    """Decode the ``raw`` text column of ``df`` in the given format."""
    if fmt == "csv":
        return codecs.unpack_csv(df, "raw", schema, keep, null_marker)
    if fmt == "json":
        return codecs.unpack_json(df, "raw", schema, keep)
    raise ValueError(f"unsupported message format {fmt!r}; expected one of {FORMATS}")


def decode_records(records: DataFrame, fmt: str, schema: StructType,
                   keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """One row per record: ``keep`` columns, then the declared fields.

    With ``with_text`` the payload text is kept as ``raw`` (for quarantine).
    """
    keep = list(POSITION if keep is None else keep)
    staged = records.select(*keep, codecs.payload_text("value").alias("raw"))
    return unpack_text(staged, fmt, schema, keep + (["raw"] if with_text else []))


def decode_topics(records: DataFrame, plans: list[tuple[str, str, StructType]],
                  with_text: bool = False) -> DataFrame:
    """Decode several topics, each with its own format and schema, into one table.

    ``plans`` lists ``(topic, format, schema)``; every schema must declare the
    same fields. The records are read once and each is parsed once, by the
    decoder of its topic (the others are not evaluated for it).
    """
    schema = plans[0][2]
    names = [f.name for f in schema.fields]
    for _, fmt, other in plans:
        if [f.name for f in other.fields] != names:
            raise ValueError("topic schemas declare different fields")
        if fmt not in FORMATS:
            raise ValueError(f"unsupported message format {fmt!r}; expected one of {FORMATS}")
    topic = F.col("topic")
    staged = records.filter(topic.isin([t for t, _, _ in plans])).select(
        *POSITION, codecs.payload_text("value").alias("raw"))
    parsed = F.struct(*[
        F.when(topic == name, (codecs.decode_csv if fmt == "csv" else codecs.decode_json)(
            F.col("raw"), doc)).alias(f"_p{i}")
        for i, (name, fmt, doc) in enumerate(plans)])
    keep = POSITION + (["raw"] if with_text else [])
    wide = codecs.unpack(staged, parsed, keep)

    def field(f) -> Column:
        values = [F.col(f"_p{i}")[f.name] if fmt == "csv"
                  else codecs.typed_json_field(F.col(f"_p{i}")[f.name], f.dataType)
                  for i, (_, fmt, _) in enumerate(plans)]
        return F.coalesce(*values).alias(f.name)

    return wide.select(*keep, *[field(f) for f in schema.fields])


def filter_required(decoded: DataFrame, schema: StructType) -> DataFrame:
    """Records whose required fields (``nullable: false``) are all present.

    NaN counts as present. A document with no required field keeps all.
    """
    required = [f.name for f in schema.fields if not f.nullable]
    return decoded.filter(all_present(required))


def rejection_reason(decoded: DataFrame, required_by_topic: dict[str, list[str]],
                     features: list[str]) -> Column:
    """First reason a decoded record cannot be scored, or null.

    ``no_payload`` (null or empty), ``required_missing`` (a required field of
    the record's topic document is null), ``unusable_feature`` (a model
    feature is null, NaN or infinite).
    """
    no_payload = F.col("raw").isNull() | (F.col("raw") == "")
    missing: Column = F.lit(False)
    for topic, required in required_by_topic.items():
        missing = F.when(F.col("topic") == topic, ~all_present(required)).otherwise(missing)
    unusable = ~all_usable(decoded.schema, features)
    return (F.when(no_payload, F.lit("no_payload"))
            .when(missing, F.lit("required_missing"))
            .when(unusable, F.lit("unusable_feature")))


def mark_records(decoded: DataFrame, required_by_topic: dict[str, list[str]],
                 features: list[str]) -> DataFrame:
    """Every record with ``outcome`` (accepted or rejected) and ``reason``.

    Rejected rows keep only their position, reason and raw text; accepted
    rows keep their decoded fields and no raw text.
    """
    reason = rejection_reason(decoded, required_by_topic, features)
    fields = [c for c in decoded.columns if c not in POSITION and c != "raw"]
    rejected = reason.isNotNull()
    return decoded.select(
        *POSITION,
        *[F.when(~rejected, F.col(f"`{c}`")).alias(c) for c in fields],
        reason.alias("reason"),
        F.when(rejected, F.col("raw")).alias("raw"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"))


def split_records(decoded: DataFrame, required_by_topic: dict[str, list[str]],
                  features: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): scorable records, and the others with a reason.

    ``decoded`` must keep the payload text as ``raw``. Rejected rows are
    ``topic, partition, offset, reason, raw``.
    """
    marked = decoded.withColumn("reason", rejection_reason(decoded, required_by_topic, features))
    accepted = marked.filter(F.col("reason").isNull()).drop("reason", "raw")
    rejected = marked.filter(F.col("reason").isNotNull()).select(*POSITION, "reason", "raw")
    return accepted, rejected
