"""Incidents made of alarms, and live features compared with stored ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from flowlens.operators import drift, incidents
from flowlens.plans import common

from .conftest import rows_of

START = dt.datetime(2026, 5, 4)
PAUSE = dt.timedelta(minutes=30)


def by_hand(alarms) -> list[tuple]:
    """Incidents of (source, at, target, setups) rows, alarm by alarm."""
    found, last = [], {}
    for source, at, target, setups in sorted(alarms, key=lambda a: a[1]):
        if source not in last or at - last[source][2] > PAUSE:
            last[source] = [source, at, at, 0, set(), set()]
            found.append(last[source])
        incident = last[source]
        incident[2] = at
        incident[3] += 1
        incident[4] |= {target} - {None}
        incident[5] |= set(setups)
    return sorted(((*i[:4], len(i[4]), len(i[5])) for i in found), key=repr)


def grouped(spark, alarms):
    df = spark.createDataFrame(alarms, "source string, at timestamp, target string, setups array<int>")
    return rows_of(incidents.group_incidents(df))


def test_an_incident_ends_after_more_than_the_pause(spark):
    tick = dt.timedelta(microseconds=1)
    at = [START, START + PAUSE, START + 2 * PAUSE + tick, START + 2 * PAUSE + tick]
    alarms = [("a", t, None, [1]) for t in at]
    assert grouped(spark, alarms) == by_hand(alarms)
    assert [r[3] for r in by_hand(alarms)] == [2, 2]
    assert grouped(spark, []) == []


def test_incidents_of_many_alarms(spark):
    # Made-up alarms: one source raises most of them, some have no source or target.
    rng = random.Random(5)
    alarms = [(rng.choice(["hot"] * 5 + ["b", "c", None]),
               START - dt.timedelta(days=20650) * (rng.random() < 0.1)
               + dt.timedelta(seconds=rng.randrange(0, 400_000)),
               rng.choice(["x", "y", "z", None]), rng.sample(range(4), rng.randrange(1, 3)))
              for _ in range(600)]
    assert grouped(spark, alarms) == by_hand(alarms) and len(by_hand(alarms)) > 100


def test_alarms_without_a_time_form_one_incident(spark):
    alarms = [("a", None, "x", [1]), ("a", None, "y", [2]), ("a", START, "x", [1])]
    assert grouped(spark, alarms) == [("a", None, None, 2, 2, 2), ("a", START, START, 1, 1, 1)]


def distance(a: list[float], b: list[float]) -> float | None:
    if not a or not b:
        return None
    at = np.union1d(a, b)
    return float(np.abs(np.searchsorted(np.sort(a), at, "right") / len(a)
                        - np.searchsorted(np.sort(b), at, "right") / len(b)).max())


def compared_by_hand(stored, live, feature) -> tuple:
    def usable(rows):
        return [float(r[feature]) for r in rows if r[feature] is not None and math.isfinite(r[feature])]

    a, b = usable(stored), usable(live)
    return (len(live), 1 - len(a) / len(stored) if stored else None,
            1 - len(b) / len(live) if live else None, distance(a, b))


def test_odd_columns_are_compared(spark):
    nan, inf = float("nan"), float("inf")
    stored = spark.createDataFrame(
        [(1.0, "2", 1), (nan, "x", 2), (-0.0, None, 3), (inf, "3", 4)], "a double, b string, c int")
    new = spark.createDataFrame([("t", 0.0, "2"), ("t", 1.0, "3"), ("u", None, "9"), ("no", 5.0, "5")],
                                "topic string, A double, b string")
    rows = drift.compare_columns(stored, new, ["a", "b", "c"], "topic", ["t", "u", "none"])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows.collect()} == {
        ("t", "a"): (2, 0.5, 0.0, 0.0), ("t", "b"): (2, 0.5, 0.0, 0.0), ("t", "c"): (2, 0.0, 1.0, None),
        ("u", "a"): (1, 0.5, 1.0, None), ("u", "b"): (1, 0.5, 0.0, 1.0), ("u", "c"): (1, 0.0, 1.0, None),
        ("none", "a"): (0, 0.5, None, None), ("none", "b"): (0, 0.5, None, None),
        ("none", "c"): (0, 0.0, None, None)}
    assert drift.compare_columns(stored, new, [], "topic", ["t"]).collect() == []
    empty = drift.compare_columns(stored.limit(0), new.limit(0), ["a"], "topic", ["t"]).collect()
    assert [tuple(r) for r in empty] == [("t", "a", 0, None, None, None)]
