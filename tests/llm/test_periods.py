"""Periodic runs and common prefixes against brute force."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import jobs, periods
from flowlens.llm import words as W
from flowlens.llm.prefixes import CommonPrefixes

from .conftest import words


def runs_of(tokens):
    """Every run by trying all periods from the smallest on."""
    n, found = len(tokens), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and tokens[j] == tokens[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(tokens, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(tokens) if i not in gone)


def repetitive(rng, n):
    """Random words from few different ones, with made-up repeats put in."""
    letters = rng.choice(["a", "ab", "abcdefghijk"])
    out = rng.choices(letters, k=n)
    for _ in range(rng.randrange(4)):
        block, at = rng.choices(letters, k=rng.randint(1, 15)), rng.randint(0, len(out))
        out[at:at] = (block * 90)[:rng.randint(10, 90)]
    return " ".join(out)


def test_common_prefixes_of_all_suffix_pairs():
    rng = random.Random(5)
    for size in (1, 12, 13, 14, 90):
        symbols = np.array([rng.randrange(2) for _ in range(size)] + [9], dtype=np.int64)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        a, b = a[a != b], b[a != b]
        found = CommonPrefixes(symbols).common(a, b)
        for i, j, length in zip(a, b, found):
            assert (symbols[i:i + length] == symbols[j:j + length]).all()
            assert max(i, j) + length <= size and symbols[i + length] != symbols[j + length]


@pytest.mark.parametrize("seed", range(20))
def test_runs_of_neighbouring_documents(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng, rng.choice([0, 3, 60, 200])) for _ in range(5)]
    texts += texts[:2]
    for part in W.slices(pa.array(texts, pa.large_string())):
        doc, start, length, period = periods.find_runs(part)
        found = [[] for _ in texts]
        for d, s, n, q in zip(doc, start - part.first[doc], length, period):
            found[d].append((s, n, q))
        assert found == [runs_of(text.split()) for text in texts]


def test_a_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "x " * 100_000)], "doc_id int, text string")
    row = periods.collapse_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 100_000, 1)] and bytes(row["collapsed"]) == b"x"


def test_report_over_odd_documents(spark, documents):
    rng = random.Random(11)
    more = spark.createDataFrame([(900 + i, repetitive(rng, 150)) for i in range(20)],
                                 "doc_id bigint, text string")
    docs = documents.select("doc_id", "text").unionByName(more)
    expected = []
    for doc_id, text in docs.collect():
        tokens = words(text)
        runs = runs_of(tokens) if len(tokens) < 3000 else []
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        expected.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256(lines.encode()).hexdigest(),
                         hashlib.sha256(collapsed(tokens, runs).encode()).hexdigest()))
    found = [tuple(r) for r in jobs.report_periodic_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_documents(no_documents):
    assert jobs.report_periodic_runs(no_documents).count() == 0
