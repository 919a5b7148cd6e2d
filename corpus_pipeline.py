"""From raw documents to token ids in training order.

Each stage takes the documents that the one before kept and returns those that go on. ``run``
writes each stage's result to the session's shared work folder and reads it again, so a lost
executor never sends the pipeline back past the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.llm import exact_dedup, language_id, mixing, ngram_join, sentencepiece_bpe
from crosswave.llm.common import col, in_learning_part, unused_names
from crosswave.session import materialize, number_written_rows

MOST_BROADCAST_IDS = 1 << 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents that have no language, and drop those in which none can be told.

    These are the documents without a letter. Labels that a document has stay. Without any label
    to learn from, every language is unknown; documents with a letter then go on unlabelled.
    """
    model = language_id.learn(docs.filter(in_learning_part("doc_id")))
    found, score = unused_names(docs, "found_lang", "found_score")
    told = F.nullif(F.col(found), F.lit(language_id.UNKNOWN))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = language_id.identify(docs, model, pred_col=found, score_col=score).filter(told.isNotNull() | has_letter)
    return known.withColumn("lang", F.coalesce("lang", told)).select(*[col(c) for c in docs.columns])


def no_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.near_duplicate_groups(docs)
    extra = materialize(groups.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias("doc_id")), "near-copies")
    small = extra.count() <= MOST_BROADCAST_IDS
    return docs.join(F.broadcast(extra) if small else extra, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and put all in training order.

    Every document is taken once. A fifth more words come from second passes, shared by the
    square root of a source's size, so that small sources gain most. Large sources lead early,
    small ones late.
    """
    sources = mixing.source_sizes(docs)
    whole = sources.agg(F.greatest(F.lit(1), F.sum("source_size")).alias("all_words"))
    share = F.col("source_size") / F.lit(whole.first()["all_words"] or 1)
    weight = F.sqrt(share) + 1e-9
    knots = mixing.schedule([0, 1], [weight * (0.5 + share), weight * (1.5 - share)])
    targets = mixing.plan_targets(sources.withColumn("knots", knots), total=1.2, at_least=1.0)
    return mixing.in_training_order(docs, targets)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with an end id, and its position in training from 0.

    The training order is that in which the documents were written, so they must come from files.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    placed = number_written_rows(docs.select("doc_id", "lang", "source", "text"), "position")
    return sentencepiece_bpe.encode_and_decode(placed, model).select(
        "position", "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("known language", known_language),
    ("no copies", no_copies),
    ("no near copies", no_near_copies),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, sorted by position in training."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs.orderBy("position")
