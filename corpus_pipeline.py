"""From raw documents to token ids, in five stages.

Each stage reads all that the one before it kept. ``run`` writes every stage's
result to the shared work folder, so a lost executor never sends the pipeline
back to its start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import bpe, mixing, quality, similar, suffixes
from flowlens.session import work_path
from flowlens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the documents' character counts in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns) \
        if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that fail a quality rule."""
    return quality.apply_policy(quality.quality_ledger(docs), quality.TRAINING_POLICY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return similar.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well out of the texts."""
    return _measured(suffixes.without_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents up to its budget, repeating epochs if needed."""
    return _measured(mixing.mixed_documents(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
