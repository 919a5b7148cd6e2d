"""The corpus operators applied to the tables of a folder, one query for each.

Every query reads its whole table and all text in it. Columns called ``*_sha256`` are lowercase
hex digests that stand for long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosswave.llm import embedding_dedup, exact_dedup, fingerprint, language_id, mixing, ngram_join, personal_data, sentencepiece_bpe, sharding, toxicity, warc
from crosswave.llm.common import in_learning_part, text_of
from crosswave.session import fresh_dir


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{table}.parquet"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays for each text: one row per document."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from each document by a mix of one and a half times the corpus.

    Sources in name order weigh 3, 1 and 2 in turn. Those of weight 3 lead early in training,
    those of weight 1 late. ``position`` is when a document is first due, from 0 to 1. The rows
    are range-sorted by it; documents that the mix leaves out come last.
    """
    docs = read(spark, base, "documents").select("doc_id", "source", "text")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    turn = (F.row_number().over(by_name) - 1) % 3
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), turn + 1)
    tilt = F.element_at(F.array(F.lit(0.5), F.lit(-0.5), F.lit(0.0)), turn + 1)
    sources = mixing.source_sizes(docs).withColumn(
        "knots", mixing.schedule([0, 1], [weight * (1 + tilt), weight * (1 - tilt)]))
    mixed = mixing.mix(docs, mixing.plan_targets(sources, total=1.5, at_most=2.0))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                        F.get("takes", F.lit(0))["position"].alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def tokenized(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, base, "documents").select("doc_id", "text")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return sentencepiece_bpe.encode_and_decode(docs.select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def text_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they and its neighbour are."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    out = fingerprint.compare_with_next(docs)

    def written(name: str):
        return F.array_join(F.transform(name, lambda h: F.lower(F.hex(h))), ",").alias(name)

    return out.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      written("fingerprint"), written("edited_fingerprint"), "near_edited", "near_next")


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """The shard of each document among 40, its slot there, and its shard among 41."""
    docs = read(spark, base, "documents")
    text = text_of("text")
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read(spark, base, "documents")
    model = language_id.learn(docs.filter(in_learning_part("doc_id")).select("lang", "text"))
    out = docs.select("doc_id", (~in_learning_part("doc_id")).alias("held_out"), "text")
    return language_id.identify(out, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies to which each document belongs, named by its smallest id."""
    return ngram_join.near_duplicate_groups(read(spark, base, "documents").select("doc_id", "text")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    labels = read(spark, base, "labels").filter(in_learning_part("doc_id")).select("doc_id", "toxic")
    model = toxicity.learn(docs, labels)
    scored = toxicity.score_toxicity(docs.withColumn("held_out", ~in_learning_part("doc_id")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near duplicates of each embedding within its label, and which one of each group stays."""
    vectors = read(spark, base, "embeddings").select("vec_id", "label", "embedding")
    return embedding_dedup.near_duplicates(vectors).select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from newly written web archives."""
    pages = read(spark, base, "pages")
    path = fresh_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(pages), path, warc.train_dictionary(pages))
    return warc.read_archives(spark, path).select(
        warc.page_id("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").cast("long").alias("refers_to"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: how many spans of each kind, and where they are.

    ``base_sha256`` stands for the spans that fixed patterns find, ``spans`` lists all.
    """
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    return found.select("doc_id", *counts, F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
