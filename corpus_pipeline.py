"""Turn raw documents into a training mix.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before kept. The stages' results are written as Parquet, so a stage that
fails or loses executors starts from a stored table. Documents have the columns
``doc_id, text, lang, source, n_chars``; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.decontamination import decontaminate
from cabflow.llm.jaccard_join import near_duplicates
from cabflow.llm.source_mixing import mix_sources
from cabflow.llm.substring_dedup import remove_repeats
from cabflow.llm.toxicity import held_out, score_toxicity
from cabflow.session import materialize


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought in line with the changed text."""
    chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(chars)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose restored text is not toxic, as learned from the labelled ones; NULL and empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(docs, labels, learn=~held_out()).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id stay.

    Of rows that share an id, one for each different text stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first.hint("shuffle_merge"), on="doc_id", how="left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id also holds; none is dropped, even if nothing is left."""
    return _like(docs, remove_repeats(docs))


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; none is dropped, even if nothing is left."""
    return _like(docs, decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with the number of ``copies`` to train on; texts without words are left out."""
    return mix_sources(docs).where("copies > 0 AND size > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", cut_benchmark),
    ("source_mixing", take_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
