"""The operators applied to the tables of a corpus folder.

Each job takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet, works on the whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm import fingerprints, graded_quality, hard_negatives, language_model, packing, phrases, quality_rules
from jamcast.llm import similar_texts, similar_vectors, toxicity, url_filter, word_bpe
from jamcast.llm import training_order as order
from jamcast.session import run_folder, use_checkpoints


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's text, the rules' posterior quality and whether it is kept."""
    use_checkpoints(spark)
    stats = quality_rules.with_text_stats(table(spark, folder, "documents").select("doc_id", "text")).checkpoint()
    rules = quality_rules.default_rules()
    judged = quality_rules.judge(stats, quality_rules.fit_rules(stats, rules), rules)
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*base, "quality")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens, the last of them id 0, lie in training sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), with_ids=False, end_id=0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category and the verdict for every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, table(spark, folder, "labels")))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 junk, 1 readable but toxic, 2 good."""
    documents, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = graded_quality.learn_grades(documents, labels.select("doc_id", grade.alias("grade")), 3)
    return graded_quality.score_grades(documents, model)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.learn_urls())
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_odds")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, similarity 0.8 or more."""
    use_checkpoints(spark)
    return similar_texts.group_similar(table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token sequences in random order and returns each one's slot."""
    shards = run_folder(spark, "training_order")
    return order.materialise_order(table(spark, folder, "documents"), shards, seed=20_240_517)


def encoded_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text for every document."""
    found = word_bpe.encode_and_decode(table(spark, folder, "documents").select("doc_id", "text"))
    digests = {f"{c}_sha256": F.sha2(F.col(c).cast("binary"), 256) for c in ("ids", "decoded")}
    return found.select("doc_id", "n_tokens", *[column.alias(name) for name, column in digests.items()])


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from training."""
    use_checkpoints(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(table(spark, folder, "documents"), held_out)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of an edited version, and their likeness."""
    return fingerprints.fingerprint_neighbours(table(spark, folder, "documents"))


def ranked_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 100 times or more."""
    use_checkpoints(spark)
    return phrases.collocations(table(spark, folder, "documents"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector.  A seventh of the labels is moved on by
    one first, so that near neighbours with another label exist."""
    use_checkpoints(spark)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_negatives(rows, F.col("id") % 50 == 0)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every vector: equal labels and a cosine of 0.98 or more."""
    use_checkpoints(spark)
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return similar_vectors.group_vectors(rows).withColumnRenamed("id", "vec_id")
