"""Schema documents: Spark struct schemas stored as JSON text.

A document declares the fields of a flow table or topic; ``nullable: false``
marks a required field, which stream validation enforces. Documents are read
whole, so pretty-printed JSON works. Batch reads take the declared fields
and types; the required flags are read from the document, never from a
DataFrame schema (file sources mark every column nullable).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The JSON layout of a struct schema document, as a Spark type for from_json.
DOCUMENT_TYPE = ("struct<type:string,fields:array<struct<name:string,type:string,"
                 "nullable:boolean,metadata:string>>,_corrupt:string>")

# Short SQL names for the JSON type names a document may use.
SIMPLE_TYPE_NAMES = {
    "long": "bigint",
    "integer": "int",
    "short": "smallint",
    "byte": "tinyint",
}


class SchemaDocumentError(ValueError):
    """A schema document that is not valid JSON or not a struct schema."""


def parse_schema_document(text: str) -> StructType:
    """Parse a whole document (one line or pretty-printed) into a StructType."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise SchemaDocumentError(f"schema document is not valid JSON: {exc}") from exc
    if not isinstance(obj, dict) or obj.get("type") != "struct":
        raise SchemaDocumentError("schema document is not a struct schema")
    try:
        return StructType.fromJson(obj)
    except (KeyError, TypeError, ValueError) as exc:
        raise SchemaDocumentError(f"schema document is not a struct schema: {exc}") from exc


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema document file whole and parse it."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise SchemaDocumentError(f"schema document {path} is empty")
    return parse_schema_document(row[0])


def document_text(docs: DataFrame, *, schema_id: int | None = None,
                  topic: str | None = None, name: str | None = None) -> str:
    """The text of one document of a ``schema_docs`` table, chosen by id, topic or name."""
    cond = F.lit(True)
    if schema_id is not None:
        cond = cond & (F.col("schema_id") == schema_id)
    if topic is not None:
        cond = cond & (F.col("topic") == topic)
    if name is not None:
        cond = cond & (F.col("name") == name)
    rows = docs.filter(cond).select("doc").limit(2).collect()
    if len(rows) != 1:
        raise SchemaDocumentError(
            f"expected one schema document for id={schema_id} topic={topic} name={name}, "
            f"found {len(rows)}")
    return rows[0]["doc"]


def required_fields(schema: StructType) -> list[str]:
    """Names of the fields a document marks as required (not nullable)."""
    return [f.name for f in schema.fields if not f.nullable]


def _simple_type(type_col: Column) -> Column:
    expr = type_col
    for json_name, sql_name in SIMPLE_TYPE_NAMES.items():
        expr = F.when(type_col == json_name, F.lit(sql_name)).otherwise(expr)
    return expr


def _parsed(docs: DataFrame) -> DataFrame:
    parsed = docs.select(
        "schema_id", "name", "doc",
        F.from_json("doc", DOCUMENT_TYPE,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("d"))
    valid = (F.col("d").isNotNull() & F.col("d._corrupt").isNull()
             & (F.col("d.type") == "struct") & F.col("d.fields").isNotNull())
    return parsed.withColumn("valid", valid)


def document_fields(docs: DataFrame) -> DataFrame:
    """One row per (schema_id, position) of every parseable document.

    Columns ``schema_id, position, name, type, required``: position counts
    from 1, the name is kept exactly as written and the type is a short SQL
    name. A document that does not parse yields no rows.
    """
    fields = (_parsed(docs).filter("valid")
              .select("schema_id", F.posexplode("d.fields").alias("pos", "f")))
    return fields.select(
        F.col("schema_id").cast("int").alias("schema_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"),
        _simple_type(F.col("f.type")).alias("type"),
        (~F.coalesce(F.col("f.nullable"), F.lit(True))).alias("required"),
    )


def unparseable_documents(docs: DataFrame) -> DataFrame:
    """Documents that do not parse as a struct schema: ``schema_id, name``."""
    return _parsed(docs).filter(~F.col("valid")).select(
        F.col("schema_id").cast("int").alias("schema_id"), "name")
