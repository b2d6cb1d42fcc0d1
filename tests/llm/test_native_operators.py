"""Quality ledger, source mix, shards and fingerprints against plain Python."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowlens.llm import fingerprints, mixing, quality, sharding

from .conftest import made_up_rows, words


def measured(text):
    text, w = text or "", words(text)
    windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1
               for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_brute_force(documents):
    ledger = quality.quality_ledger(documents)
    for row in ledger.select("document.text", *quality.MEASURES).collect():
        assert tuple(row)[1:] == measured(row.text), row.text and row.text[:60]


def test_policies_and_ablations_follow_the_bits(documents):
    ledger = quality.quality_ledger(documents).cache()
    policy = quality.TRAINING_POLICY
    kept = quality.apply_policy(ledger, policy)
    assert kept.columns == documents.columns
    bits = [r.failures for r in ledger.collect()]
    assert kept.count() == sum(b & policy.mask == 0 for b in bits)
    for row in quality.ablations(ledger, [policy, quality.BASE_POLICY]).collect():
        mask = policy.mask if row.policy == policy.name else quality.BASE_POLICY.mask
        bit = quality.BITS[row.rule]
        assert row.rejected == sum(b & bit != 0 for b in bits)
        assert row.rejected_alone == sum(b & mask == bit for b in bits)


def water_filled(sizes, weights, limit):
    """Share by weight, again and again, until no source is above its limit."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        target = {s: limit * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > limit * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets_and_repeats(documents):
    rows = mixing.mix_sources(documents, key_ranges=4).collect()
    assert len(rows) == documents.count()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expect = water_filled(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3)
    for source in sizes:
        mine = [r for r in rows if r.source == source]
        assert abs(mine[0].target - expect[source]) < 1e-6
        assert mine[0].source_size == sizes[source]
        assert sum(r.taken for r in mine) == round(mine[0].target)
        assert all(0 <= r.taken <= 3 * r["size"] for r in mine)
    again = mixing.mix_sources(documents.repartition(5), key_ranges=4).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_mixed_documents_hold_the_words_taken(documents, no_documents):
    mixed = mixing.mixed_documents(documents, key_ranges=4)
    assert mixed.columns == documents.columns
    taken = mixing.mix_sources(documents, key_ranges=4).agg(F.sum("taken")).first()[0]
    assert sum(len(words(r.text)) for r in mixed.collect()) == taken
    assert mixing.mixed_documents(no_documents).count() == 0


def test_permutation_is_one_to_one(spark):
    for count in (1, 2, 3, 10, 17, 100, 1000, 4099):
        values = [r[0] for r in spark.range(count).select(
            sharding.permuted(F.col("id"), count)).collect()]
        assert sorted(values) == list(range(count))


def test_shards_are_even_and_gapless(documents, no_documents):
    rows = sharding.shard_documents(documents, shards=4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_documents(documents.repartition(7), shards=4).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert sharding.shard_documents(no_documents).count() == 0


def test_sketches_estimate_overlap_and_merge(spark):
    texts = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 3000), (1000, 4000), (0, 60))]
    df = spark.createDataFrame([(*texts, "", None)], "a string, b string, c string, d string, e string")
    a, b, c, d, e = (fingerprints.sketch(F.col(x)) for x in "abcde")
    row = df.select(
        fingerprints.resemblance(a, b).alias("ab"), fingerprints.resemblance(a, a).alias("aa"),
        fingerprints.resemblance(a, d).alias("ad"), fingerprints.resemblance(d, e).alias("de"),
        fingerprints.distinct_shingles(a).alias("n"), fingerprints.distinct_shingles(c).alias("m"),
        fingerprints.containment(c, a).alias("ca"),
        (fingerprints.merge(a, b) == fingerprints.merge(b, a)).alias("merged")).first()
    assert abs(row.ab - 0.5) < 0.15 and row.aa == 1 and row.ad == 0 and row.de == 1
    assert abs(row.n / 2996 - 1) < 0.3 and row.m == 56 and row.ca > 0.5 and row.merged


def test_made_up_rows_hold_odd_texts():
    texts = [row[1] for row in made_up_rows()]
    assert None in texts and "" in texts and max(len(t or "") for t in texts) > 50_000
