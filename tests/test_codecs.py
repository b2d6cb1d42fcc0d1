"""CSV and JSON codecs: round trips on awkward rows and the decoding rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions import codecs
from flowlens.operators import messages
from flowlens.sources.schema_docs import parse_schema_document

AWKWARD_SCHEMA = ("id bigint, name string, n int, rate double, at timestamp, flag boolean")


def awkward_rows():
    ts = dt.datetime(2026, 5, 4, 0, 0, 20, 782991)
    return [
        (1, "plain", 7, 2.5, ts, True),
        (2, None, None, None, None, None),
        (3, "", 0, float("nan"), ts, False),
        (4, "a,b", -1, float("inf"), ts, True),
        (5, 'say "hi"', 2**31 - 1, float("-inf"), ts, True),
        (6, "two\nlines", 3, 0.1 + 0.2, ts, False),
        (7, "  padded  ", 4, 1e300, ts, True),
        (8, "tab\there", 5, -0.0, dt.datetime(1970, 1, 1), None),
    ]


@pytest.fixture(scope="module", params=["UTC", "America/New_York"])
def awkward(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark.createDataFrame(awkward_rows(), AWKWARD_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def same_rows(a, b):
    def norm(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
    return sorted(map(norm, a.collect()), key=repr) == sorted(map(norm, b.collect()), key=repr)


def test_csv_round_trip(awkward):
    encoded = awkward.select(codecs.encode_csv(awkward.schema).alias("value"))
    back = codecs.unpack_csv(encoded, "value", awkward.schema, [], codecs.NULL_MARKER)
    assert same_rows(back, awkward)


def test_json_round_trip(awkward):
    encoded = awkward.select(codecs.encode_json(awkward.columns).alias("value"))
    back = codecs.unpack_json(encoded, "value", awkward.schema, [])
    assert same_rows(back, awkward)


def test_csv_text_rules(spark):
    df = spark.createDataFrame(awkward_rows(), AWKWARD_SCHEMA)
    lines = {r.id: r.v for r in df.select("id", codecs.encode_csv(df.schema).alias("v")).collect()}
    assert lines[1] == "1,plain,7,2.5,2026-05-04 00:00:20.782991,true"
    assert lines[2] == "2,\\N,\\N,\\N,\\N,\\N"
    assert lines[3].startswith('3,"",0,NaN,')
    assert lines[4].startswith('4,"a,b",-1,Infinity,')
    assert lines[5].startswith('5,"say ""hi""",2147483647,-Infinity,')
    assert lines[7].startswith('7,"  padded  ",4,1.0E300,')


def test_json_text_rules(spark):
    df = spark.createDataFrame(awkward_rows(), AWKWARD_SCHEMA)
    doc = {r.id: r.v for r in df.select("id", codecs.encode_json(df.columns).alias("v")).collect()}
    assert doc[2] == '{"id":2}'
    assert '"rate":"NaN"' in doc[3]
    assert '"at":"2026-05-04T00:00:20.782991Z"' in doc[1]


# Decoding rules on hand-made messages, some deliberately malformed for the test.
MESSAGE_DOC = ('{"type":"struct","fields":[{"name":"id","type":"long","nullable":false,"metadata":{}},'
               '{"name":"proto","type":"string","nullable":true,"metadata":{}},'
               '{"name":"rate","type":"double","nullable":false,"metadata":{}}]}')

CSV_CASES = [
    ("1,tcp,2.5", (1, "tcp", 2.5), True),
    ("2,,2.5", (2, None, 2.5), True),
    ("3,2.5", (3, "2.5", None), False),
    (",tcp,2.5", (None, "tcp", 2.5), False),
    ("x,tcp,2.5", (None, "tcp", 2.5), False),
    ("6.0,tcp,2.5", (None, "tcp", 2.5), False),
    ("7,tcp,2.5,9", (7, "tcp", 2.5), True),
    ('8,"a,b",2.5', (8, "a,b", 2.5), True),
    ("9,tcp,NaN", (9, "tcp", "NaN"), True),
    ("10,tcp,nan", (10, "tcp", None), False),
    ("id,proto,rate", (None, "proto", None), False),
    ("", (None, None, None), False),
    (None, (None, None, None), False),
]


def test_csv_decoding_rules(spark):
    schema = parse_schema_document(MESSAGE_DOC)
    rows = [(i, "t", 0, None if text is None else text.encode()) for i, (text, _, _) in
            enumerate(CSV_CASES)]
    records = spark.createDataFrame(rows, "offset bigint, topic string, partition int, value binary")
    decoded = messages.decode_records(records, "csv", schema)
    kept = {r.offset for r in messages.filter_required(decoded, schema).collect()}
    got = {r.offset: (r.id, r.proto, "NaN" if isinstance(r.rate, float) and math.isnan(r.rate)
                      else r.rate) for r in decoded.collect()}
    for i, (_, expect, passes) in enumerate(CSV_CASES):
        assert got[i] == expect, CSV_CASES[i]
        assert (i in kept) == passes, CSV_CASES[i]


JSON_CASES = [
    ('{"a":1,"b":"x","z":1}', (1, "x"), True),
    ('{"b":"x"}', (None, "x"), False),
    ('{"a":1.0,"b":"x"}', (None, "x"), False),
    ('{"a":"1","b":"x"}', (None, "x"), False),
    ('{"A":1}', (None, None), False),
    ("junk", (None, None), False),
]


def test_json_decoding_rules(spark):
    schema = StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": "a", "type": "integer", "nullable": False, "metadata": {}},
            {"name": "b", "type": "string", "nullable": True, "metadata": {}}]})
    rows = [(i, "t", 0, text.encode()) for i, (text, _, _) in enumerate(JSON_CASES)]
    records = spark.createDataFrame(rows, "offset bigint, topic string, partition int, value binary")
    decoded = messages.decode_records(records, "json", schema)
    kept = {r.offset for r in messages.filter_required(decoded, schema).collect()}
    got = {r.offset: (r.a, r.b) for r in decoded.collect()}
    for i, (_, expect, passes) in enumerate(JSON_CASES):
        assert got[i] == expect
        assert (i in kept) == passes


def test_json_timestamps_as_text_or_epoch_millis(spark):
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "at", "type": "timestamp", "nullable": True, "metadata": {}}]})
    texts = ['{"at":"2026-05-04 00:28:41.539983"}', '{"at":"2026-05-04T00:28:41.539983Z"}',
             '{"at":1777854521539}', '{"at":"soon"}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.at for r in codecs.unpack_json(df, "v", schema, []).collect()]
    assert got[0] == got[1] == dt.datetime(2026, 5, 4, 0, 28, 41, 539983)
    assert got[2] == dt.datetime(2026, 5, 4, 0, 28, 41, 539000)
    assert got[3] is None


def test_invalid_utf8_becomes_replacement_character(spark):
    df = spark.createDataFrame([(b"ok\xff",), (None,), (b"",)], "value binary")
    texts = [r.t for r in df.select(codecs.payload_text("value").alias("t")).collect()]
    assert texts == ["ok�", None, ""]


def test_decoding_parses_each_message_once(spark):
    schema = parse_schema_document(MESSAGE_DOC)
    records = spark.createDataFrame([(0, "t", 0, b"1,tcp,2.5")],
                                    "offset bigint, topic string, partition int, value binary")
    decoded = messages.filter_required(messages.decode_records(records, "csv", schema), schema)
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
    assert "PythonUDF" not in plan


def test_unknown_format_is_rejected(spark):
    records = spark.createDataFrame([(0, "t", 0, b"x")],
                                    "offset bigint, topic string, partition int, value binary")
    with pytest.raises(ValueError):
        messages.decode_records(records, "xml", parse_schema_document(MESSAGE_DOC))


def test_encoding_runs_without_python_workers(spark):
    df = spark.createDataFrame(awkward_rows(), AWKWARD_SCHEMA)
    out = df.select(codecs.encode_csv(df.schema), codecs.encode_json(df.columns),
                    F.lit(1))
    assert "PythonUDF" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_json_values_keep_to_their_declared_type(spark):
    # Payloads made up for this test.
    schema = StructType.fromDDL("a string, n int, at timestamp")
    texts = ['{"a":"x","n":1,"at":"2026-05-04T00:00:01Z"}', '{"a":123,"n":"7"}', '{"a":true}',
             '{"a":"x","n":1},xxxx,xxxx', '[{"a":"x"}]', '{"at":"2026"}', "", None, '{"a":"x"']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, v string")
    got = {r.id: (r.a, r.n, r.at and r.at.year)
           for r in codecs.unpack_json(df, "v", schema, ["id"]).collect()}
    assert got == {0: ("x", 1, 2026), 1: (None, None, None), 2: (None, None, None),
                   3: (None, None, None), 4: (None, None, None), 5: (None, None, 2026),
                   6: (None, None, None), 7: (None, None, None), 8: (None, None, None)}


def test_json_text_must_be_one_object(spark):
    """Made-up payloads: only the first two are a single JSON object."""
    good = ['{"a":1,"b":"x"}', ' \n{"a":1,"b":"x"}\t ']
    bad = ['{"a":1,"b":"x"}] junk', '{"a":1,"b":"x"}]', '{"a":1} {"a":2}', '{"a":1},{"a":2}',
           '{"a":1},{"_end0":"0"}] junk', '[{"a":1}]', '{"a":1', '{"a":1}}', "1", "null", "", None,
           '{"a":1},', ',{"a":1}', '{"a":1}],[']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "id int, v string")
    schema = StructType.fromDDL("a int, b string, _end0 string")
    got = {r.id: (r.a, r.b, r._end0) for r in codecs.unpack_json(df, "v", schema, ["id"]).collect()}
    for i in range(len(good + bad)):
        assert got[i] == ((1, "x", None) if i < len(good) else (None, None, None)), (good + bad)[i]
