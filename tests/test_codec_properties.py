"""Round-trip properties of the codecs over generated rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlens.functions import codecs

SCHEMA = "id bigint, text string, n int, rate double, at timestamp"

# Any text but the CSV null marker itself, which reads back as null by definition.
texts = st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12).filter(
    lambda s: s != codecs.NULL_MARKER))
rows = st.lists(st.tuples(
    st.integers(-2**63, 2**63 - 1),
    texts,
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                      max_value=dt.datetime(2100, 1, 1))),
), min_size=1, max_size=20)


def canon(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def same(a, b):
    return sorted(map(canon, a), key=repr) == sorted(map(canon, b), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_csv_round_trip_property(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    encoded = df.select(codecs.encode_csv(df.schema).alias("value"))
    back = codecs.unpack_csv(encoded, "value", df.schema, [], codecs.NULL_MARKER)
    assert same([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_json_round_trip_property(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    encoded = df.select(codecs.encode_json(df.columns).alias("value"))
    back = codecs.unpack_json(encoded, "value", df.schema, [])
    assert same([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
