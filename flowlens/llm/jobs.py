"""Text preparation jobs over a data folder.

Each job reads the folder's ``documents`` table (``doc_id``, ``text``,
``source``) whole and returns one row per document, except where it says
otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (bpe, fingerprints, importance, licenses, mixing, periods, quality, records,
                          sharding, similar, substrings, suffixes, vectors)
from flowlens.session import work_path
from flowlens.sources.tables import read_table

DOCUMENTS = "documents"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of the quality rules."""
    ledger = quality.quality_ledger(_documents(spark, data_dir))
    return ledger.select(
        "document.doc_id", *quality.MEASURES, "failures",
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes(quality.TRAINING_POLICY).alias("kept"))


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a hash of what stays without passages of earlier documents."""
    return substrings.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that earlier documents hold as well, one row for each."""
    return suffixes.repeated_passages(_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return similar.near_duplicate_groups(_documents(spark, data_dir))


def write_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold."""
    path = work_path(spark, "token_records", uuid.uuid4().hex)
    records.write_records(_documents(spark, data_dir), path)
    return records.read_in_order(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, with equal row counts per shard."""
    return sharding.shard_documents(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and hashes of each document's token ids and of the text decoded from them."""
    coded = bpe.decode_documents(bpe.encode_documents(_documents(spark, data_dir)))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def compare_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, with their likeness.

    ``rows`` hold ``doc_id``, ``text``, its ``edited`` version and ``next_text``,
    the text of another document. Shows how far a fingerprint follows an edit.
    """
    sketched = rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.sketch(F.col("text")).alias("own"),
        fingerprints.sketch(F.col("edited")).alias("changed"),
        fingerprints.sketch(F.col("next_text")).alias("following"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("following")).alias("near_next"))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Count and hash each document's periodic runs and describe the strongest one."""
    found = periods.collapse_runs(docs).withColumn("best", periods.strongest_run(F.col("runs")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    period = -F.col("best.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.before")).alias("start"),
        "best.length", period.alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    rows = read_table(spark, data_dir, "embeddings")
    return vectors.nearest_by_product(rows, rows.where("vec_id % 100 = 0")).select(
        "query_id", "rank", "vec_id", "score")


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a quarter of them."""
    return importance.resample(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
