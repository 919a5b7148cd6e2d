"""Exact de-duplication by two-pass Bloom filtering.

The first pass marks, in one fixed-size bit table, every bit that two or more rows set.
The second pass looks each row up in that table. A row with an unmarked bit has a text that
occurs once, so it passes straight through; only the others are shuffled and compared by the
SHA-256 of their text. A false positive costs one needless row in the shuffle and never
changes the result.

The bit table has 16 bits a row, up to ``MAX_BITS``. Its broadcast is therefore bounded. A
corpus far beyond that size fills the table and sends more rows through the shuffle, where a
row is its id and digest when the caller asks for no other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.common import col, join_groups, text_of, unused_names, without

BITS_PER_ROW = 16
MAX_BITS = 1 << 27
RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def _table_words(rows: int) -> int:
    """64-bit words of the bit table for so many rows."""
    bits = 1 << max(10, (rows * BITS_PER_ROW - 1).bit_length())
    return min(bits, MAX_BITS) // 64


def _slots(text: Column, words: int) -> tuple[Column, Column, Column]:
    """The word of a text in the bit table and its two different bits there."""
    h = F.xxhash64(text)
    first = F.shiftrightunsigned(h, 58)
    second = (first + 1 + F.shiftrightunsigned(h, 40) % 63) % 64
    return F.pmod(h, F.lit(words)), first.cast("int"), second.cast("int")


def repeated_bits(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """(word, bits): the bits that at least two rows of ``docs`` set."""
    word, first, second = _slots(text_of(text_col), words)
    return (
        docs.select(word.alias("word"), F.explode(F.array(first, second)).alias("bit"))
        .groupBy("word", "bit").count().filter("count > 1")
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )


def _with_repeat_flag(docs: DataFrame, text_col: str, rows: int) -> tuple[DataFrame, str]:
    """``docs`` with a column that is false where the text certainly occurs once."""
    words = _table_words(rows)
    w, b, m, flag = unused_names(docs, "bloom_word", "bloom_bits", "bloom_mask", "bloom_repeated")
    table = repeated_bits(docs, text_col, words).select(F.col("word").alias(w), F.col("bits").alias(b))
    word, first, second = _slots(text_of(text_col), words)
    one = F.lit(1).cast("long")
    mask = F.call_function("shiftleft", one, first).bitwiseOR(F.call_function("shiftleft", one, second))
    looked_up = docs.withColumns({w: word, m: mask}).join(F.broadcast(table), w, "left")
    seen = F.coalesce(F.col(b).bitwiseAND(F.col(m)) == F.col(m), F.lit(False))
    return looked_up.withColumn(flag, seen).drop(w, b, m), flag


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the id of the copy that stays.

    Adds ``keep_id`` (largest id among the rows with an equal text), ``group_size``, ``kept``
    and ``text_sha256``; input columns of these names are replaced. Null texts equal empty
    ones. Null ids lose to all others; if a text has only null ids, ``keep_id`` is null and all
    its rows are kept. Rows that repeat both id and text are marked alike. An empty table gives
    an empty result.
    """
    total = docs.count()
    flagged, flag = _with_repeat_flag(docs, text_col, total)
    (sha,) = unused_names(docs, "copy_sha")
    digest = F.sha2(text_of(text_col).cast("binary"), 256)
    rest = without(docs, *RESULT)
    single = flagged.filter(~F.col(flag)).select(
        *rest, col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest.alias("text_sha256"))
    maybe = flagged.filter(F.col(flag)).withColumn(sha, digest)
    groups = maybe.groupBy(sha).agg(F.max(col(id_col)).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    compared = join_groups(maybe.select(*rest, sha), groups, sha, "group_size", total).select(
        *rest, "keep_id", "group_size", col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col(sha).alias("text_sha256"))
    return single.unionByName(compared)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text, the one with the largest id, with the columns of ``docs``.

    Exactly one row stays even where rows repeat both id and text. Copies are reduced on the
    map side before the shuffle, so a text that fills much of the table sends one row a task.
    """
    flagged, flag = _with_repeat_flag(docs, text_col, docs.count())
    columns = [col(c) for c in docs.columns]
    single = flagged.filter(~F.col(flag)).select(*columns)
    best = (
        flagged.filter(F.col(flag))
        .groupBy(F.sha2(text_of(text_col).cast("binary"), 256).alias("sha"))
        .agg(F.max_by(F.struct(*columns), F.struct(col(id_col))).alias("doc"))
    )
    return single.unionByName(best.select("doc.*"))
