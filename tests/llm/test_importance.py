"""Importance resampling against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from flowlens.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    tokens = WORD.findall((text or "").translate(FOLD))
    runs = tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
    return len(tokens), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def resampled(rows, target, percent=25):
    found = [(doc_id, *features(text)) for doc_id, text in rows]
    own = Counter(b for _, _, buckets in found for b in buckets)
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = own.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(10_000)]
    out = []
    for doc_id, n_words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        key = f"7:{'' if doc_id is None else doc_id}"
        share = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        noise = math.floor(-1000 * math.log(-math.log(share)))
        out.append([doc_id, len(buckets), weight, weight + noise, None, n_words])
    able = sorted((r for r in out if r[5] >= 20),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    for i, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = i + 1
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_weights_scores_and_ranks(spark, documents):
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    target = [rows[0][1], "Some words of ITS own, 12 times", None, ""]
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for percent in (25, 100, 0):
        found = importance.resample(documents, wanted, percent=percent)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, found.collect()), key=repr) == resampled(rows, target, percent)


def test_documents_like_the_target_are_drawn_more_often(spark):
    """Made-up texts: half are about ships, half about bread; the target is about ships."""
    ships, bread = "the ship sails over deep water ", "a warm loaf of fresh bread "
    docs = spark.createDataFrame(
        [(i, (ships if i % 2 else bread) * 5) for i in range(400)], "doc_id bigint, text string")
    target = spark.createDataFrame([(ships * 30,)], "text string")
    drawn = importance.resample(docs, target).where("rank IS NOT NULL")
    assert drawn.count() == 100 and drawn.where("doc_id % 2 = 1").count() > 90


def test_empty_tables(spark, documents, no_documents):
    assert importance.resample(no_documents, documents).count() == 0
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    found = importance.resample(documents, no_documents)
    assert sorted(map(tuple, found.collect()), key=repr) == resampled(rows, [])


def test_separators_and_case():
    words = importance.word_list("Ab-C9_\tÀé x\x7fy字 ".encode())
    assert [w.decode() for w in words] == ["ab", "c9", "Àé", "x", "y字"]
