"""Schema documents: whole-file parsing, field listing, declared-schema scans."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from flowlens.sources import files, schema_docs

DOC = {"type": "struct", "fields": [
    {"name": "id", "type": "long", "nullable": False, "metadata": {}},
    {"name": "src addr", "type": "string", "nullable": True, "metadata": {}},
    {"name": "port", "type": "integer", "nullable": False, "metadata": {}}]}


def test_one_line_and_pretty_documents_parse_alike():
    one = schema_docs.parse_schema_document(json.dumps(DOC))
    pretty = schema_docs.parse_schema_document(json.dumps(DOC, indent=2))
    assert one == pretty
    assert schema_docs.required_fields(one) == ["id", "port"]


def test_broken_document_raises():
    with pytest.raises(schema_docs.SchemaDocumentError):
        schema_docs.parse_schema_document(json.dumps(DOC)[:-20])
    with pytest.raises(schema_docs.SchemaDocumentError):
        schema_docs.parse_schema_document('{"type":"array"}')


def test_schema_file_is_read_whole(spark, scratch):
    path = os.path.join(scratch, "doc.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps(DOC, indent=2))
    assert schema_docs.read_schema_file(spark, path) == schema_docs.parse_schema_document(
        json.dumps(DOC))


def test_document_fields_and_unparseable(spark):
    docs = spark.createDataFrame(
        [(1, "good", json.dumps(DOC, indent=2)), (2, "cut", json.dumps(DOC)[:50]),
         (3, "empty", json.dumps({"type": "struct", "fields": []}))],
        "schema_id int, name string, doc string")
    fields = sorted(tuple(r) for r in schema_docs.document_fields(docs).collect())
    assert fields == [(1, 1, "id", "bigint", True), (1, 2, "src addr", "string", False),
                      (1, 3, "port", "int", True)]
    assert [r.schema_id for r in schema_docs.unparseable_documents(docs).collect()] == [2]


def test_scan_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.createDataFrame([(1, "a", 80)], "id bigint, name string, port int").write.parquet(path)
    declared = StructType([StructField("port", IntegerType()), StructField("id", LongType()),
                           StructField("asn", LongType())])
    got = files.scan_with_schema(spark, path, declared)
    assert got.columns == ["port", "id", "asn"]
    assert [tuple(r) for r in got.collect()] == [(80, 1, None)]
    conflicting = StructType([StructField("port", StringType())])
    with pytest.raises(files.SchemaConflictError):
        files.scan_with_schema(spark, path, conflicting)


def test_scan_by_extension(spark, scratch):
    csv = os.path.join(scratch, "flows.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write("id,port\n1,80\n2,443\n")
    df = files.scan_by_extension(spark, csv)
    assert dict(df.dtypes) == {"id": "int", "port": "int"} and df.count() == 2
    with pytest.raises(ValueError):
        files.scan_by_extension(spark, os.path.join(scratch, "flows.orc"))
