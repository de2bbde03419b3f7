"""From raw documents to training sequences.

Four stages, each on what the one before kept: toxic documents go, then those
that the quality rules reject, then all but one of each group of near copies,
and the rest is packed into sequences.  Every stage is written as Parquet and
read again, so a failed run can go on from the last whole stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm import packing, quality_rules, similar_texts, toxicity
from jamcast.session import run_folder, use_checkpoints


def where_judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], kept: Column) -> DataFrame:
    """The rows of ``docs``, with just their own columns, for which the judged text meets ``kept``.

    The rows travel whole beside their texts, so their columns may have any names.
    """
    return judge(docs.select(F.struct("*").alias("_row"), "text")).where(kept).select("_row.*")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier chain, learned from ``labels``, finds toxic."""
    chain = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return where_judged(docs, lambda rows: toxicity.score_toxicity(rows, chain), ~F.col("is_toxic"))


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or repetitive, or that the rules' votes make unlikely to be good."""
    rules = quality_rules.default_rules()
    model = quality_rules.fit_rules(quality_rules.with_text_stats(docs.select("text")), rules)
    return where_judged(docs, lambda rows: quality_rules.judge(quality_rules.with_text_stats(rows), model, rules), F.col("kept"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    A repeated id counts as one document; rows without an id are left out.
    """
    use_checkpoints(spark)
    groups = similar_texts.group_similar(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of at most 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_poor),
    ("near_copies", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
