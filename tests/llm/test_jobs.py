"""The text jobs' columns, recounted in plain Python over whole tables, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from flowlens.llm import jobs, records
from tests.llm.conftest import words

PHRASES = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache",
           ("cc", "by"): "cc-by", ("mit", "license"): "mit"}
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).select(
        "doc_id", "text").collect()


def same(found, expected):
    """Equal as multisets; on failure, a few rows of each side."""
    found, expected = Counter(map(tuple, found)), Counter(expected)
    assert not (found - expected or expected - found), (
        list((found - expected).items())[:3], list((expected - found).items())[:3])


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_verdicts(spark, folder, docs):
    def base_failed(text):
        w = words(text)
        places = defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i:i + 8])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        return len(w) < 20 or 100 * len(repeated) > 30 * len(w)

    rows = jobs.quality_verdicts(spark, folder)
    same(rows.select("doc_id", "n_words", "base_failed").collect(),
         [(d.doc_id, len(words(d.text)), base_failed(d.text)) for d in docs])
    assert rows.where("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_license_places(spark, folder, docs):
    def scanned(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        places = [(i, label) for phrase, label in PHRASES.items()
                  for i in range(len(w)) if tuple(w[i:i + len(phrase)]) == phrase]
        at = [i for i, _ in places]
        return (len(w), len(at), min(at, default=None), max(at, default=None),
                ",".join(sorted({label for _, label in places})))

    rows = jobs.scan_licenses(spark, folder)
    same(rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect(),
         [(d.doc_id, *scanned(d.text)) for d in docs])
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
               for r in rows.collect())
    assert rows.where("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_shards_hold_each_document_once(spark, folder, docs):
    rows = jobs.shard_documents(spark, folder).collect()
    data = [(d.doc_id, (d.text or "").encode()) for d in docs]
    same([(r.doc_id, r["size"], r.text_crc32) for r in rows],
         [(i, len(text) + 16, zlib.crc32(text)) for i, text in data])
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(40)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1


def test_decoded_texts_equal_the_input(spark, folder, docs):
    same(jobs.encode_and_decode(spark, folder).select("doc_id", "decoded_sha256").collect(),
         [(d.doc_id, sha256((d.text or "").encode())) for d in docs])


def test_token_records_follow_one_another(spark, folder, docs):
    tokenizer = Tokenizer.from_file(records.default_tokenizer())
    tokenizer.encode_special_tokens = True

    def ids(text):
        coded = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        return len(coded), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in coded))

    rows = sorted(jobs.write_token_records(spark, folder).collect(), key=lambda r: r.start)
    same([(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows],
         [(d.doc_id, *ids(d.text)) for d in docs])
    place = 0
    for row in rows:
        assert row.start == place
        place += row.n_tokens
    numbers = [r.doc_id for r in rows if r.doc_id is not None]
    assert numbers == sorted(numbers)
