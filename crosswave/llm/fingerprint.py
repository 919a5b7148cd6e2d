"""Document fingerprints by Order MinHash.

A text is read as overlapping runs of three tokens (k-mers). Tokens are words, but single characters
at the start of a text and in long words, so that short texts and scripts without spaces have
k-mers enough. What a token is depends only on its place and word, never on the rest of the text,
so any two texts can be compared. Each k-mer is numbered by
occurrence, so a repeated one counts as often as it stands. The k-mers with the smallest hashes
are selected and put back into text order, and each two neighbours are hashed together. Two
texts share such a pair only if they share both k-mers in the same order, so the overlap of
fingerprints falls with edits, moves and repetitions alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.common import col, text_of, unused_names, without

SELECTED = 64
POSITION_BITS = 28
BLOCKS = 4096
HEAD_CHARS = 64
LONG_WORD_BYTES = 24  # eight characters of a script such as Chinese or Thai
SPACE = r"[\x20\x09-\x0D]+"
_LOW = (1 << POSITION_BITS) - 1
RESULT = ("n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _packed(h: Column, position: Column) -> Column:
    """The high bits of a hash over the position, in one sortable number."""
    return h.bitwiseAND(F.lit(~_LOW)).bitwiseOR(position.cast("long"))


def _tokens(text: Column) -> Column:
    """The characters of the first ``HEAD_CHARS``, then words, the long ones as characters."""
    def units(word: Column) -> Column:
        return F.when(F.octet_length(word) > LONG_WORD_BYTES, F.split(word, "")).otherwise(F.array(word))

    head = F.filter(F.split(F.substring(text, 1, HEAD_CHARS), ""), lambda c: ~c.rlike(SPACE))
    rest = F.split(F.substring(text, HEAD_CHARS + 1, (1 << 31) - 1), SPACE)
    return F.concat(head, F.flatten(F.transform(rest, units)))


def add_fingerprint(df: DataFrame, text: Column, name: str, selected: int = SELECTED) -> DataFrame:
    """``df`` with the fingerprint of ``text``: a sorted array of distinct pair hashes.

    A text of fewer than three tokens is one k-mer; an empty text has the fingerprint of the
    empty k-mer. Each step is a column of its own, so that it is computed once a row.
    """
    words, kmers, starts, picked = unused_names(df, "omh_words", "omh_kmers", "omh_starts", "omh_picked")
    w, k = F.col(words), F.col(kmers)

    def same(i: Column) -> Column:
        return F.shiftright(F.get(k, i), POSITION_BITS) == F.shiftright(F.get(k, i - 1), POSITION_BITS)

    def numbered(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get(F.col(starts), run + 1), F.size(k)) - 1
        return F.transform(F.sequence(start, end), lambda i: _packed(
            F.xxhash64(F.shiftright(F.get(k, i), POSITION_BITS), i - start), F.get(k, i).bitwiseAND(F.lit(_LOW))))

    at = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(w) - 3))
    df = df.withColumn(words, _tokens(text))
    df = df.withColumn(kmers, F.sort_array(F.transform(at, lambda i: _packed(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), i))))
    df = df.withColumn(starts, F.filter(F.sequence(F.lit(0), F.size(k) - 1), lambda i: (i == 0) | ~same(i)))
    least = F.slice(F.sort_array(F.flatten(F.transform(F.col(starts), numbered))), 1, selected)
    in_order = F.array_sort(F.transform(least, lambda x: F.struct(
        x.bitwiseAND(F.lit(_LOW)).alias("at"), F.shiftright(x, POSITION_BITS).alias("h"))))
    df = df.withColumn(picked, in_order)
    p = F.col(picked)
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(p) - 2)),
                        lambda i: F.xxhash64(F.get(p, i)["h"], F.get(p, i + 1)["h"]))
    return df.withColumn(name, F.array_sort(F.array_distinct(pairs))).drop(words, kmers, starts, picked)


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two fingerprints, from 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _range_of(value: Column, cuts: list) -> Column:
    """The number of sorted ``cuts`` below ``value``, found by halving."""
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, s: F.when(
        F.coalesce(F.get(listed, n + s - 1) < value, F.lit(False)), n + s).otherwise(n))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, compare it with an edited text and with the next document.

    The next document is the one with the next smaller id; after the smallest comes the largest.
    The edited text replaces the last half of a text's characters by as many of the next text's
    first ones. Adds ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``; input columns of these names are replaced. Ids are whole
    numbers. Null texts count as empty; null ids come last; among equal ids the order is that of
    their texts. A single document is its own next one.

    Documents are dealt to at most ``BLOCKS`` ranges of ids of about equal size, and each range
    is put in order by itself. Only the first document of a range is handed to the one before it.
    """
    text, block, nxt, fp = unused_names(docs, "omh_text", "omh_block", "omh_next", "omh_print")
    shares = [i / BLOCKS for i in range(1, BLOCKS)]
    cuts = sorted(set(docs.agg(F.percentile_approx(col(id_col), shares, 10 * BLOCKS)).first()[0] or []))
    in_range = _range_of(col(id_col), cuts) if cuts else F.lit(0)
    rest = without(docs, *RESULT)
    columns = docs.select(*rest, text_of(text_col).alias(text),
                          F.when(col(id_col).isNull(), -1).otherwise(in_range).alias(block))
    t, b = F.col(text), F.col(block)
    order = [col(id_col).desc_nulls_last(), F.xxhash64(t), t]

    largest = columns.groupBy(b).agg(F.max(col(id_col)).alias("first_id"))
    same = b.eqNullSafe(F.col("first_block")) & col(id_col).eqNullSafe(F.col("first_id"))
    heads = (
        columns.join(F.broadcast(largest.withColumnRenamed(block, "first_block")), same)
        .groupBy(b).agg(F.min_by(t, F.struct(F.xxhash64(t), t)).alias(text)))
    heads = add_fingerprint(heads, t, fp).select(b, F.struct(t.alias("text"), F.col(fp).alias("print")).alias("head"))
    down = Window.orderBy(b.desc())  # one row for each range
    wrapped = F.coalesce(F.lead("head").over(down), F.first("head").over(down))
    following = heads.select(b, wrapped.alias("following"))

    here = Window.partitionBy(b).orderBy(*order)
    after = F.lead(F.struct(t.alias("text"), F.col(fp).alias("print"))).over(here)
    paired = (
        add_fingerprint(columns, t, fp).withColumn(nxt, after).join(following, block)
        .withColumn(nxt, F.coalesce(F.col(nxt), F.col("following"))))
    chars = F.char_length(t)
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring(t, F.lit(1), chars - half), F.substring(F.col(nxt)["text"], F.lit(1), half))
    paired = paired.select(*rest, chars.cast("long").alias("n_chars"), edited.alias("edited"),
                           F.col(fp).alias("fingerprint"), F.col(nxt)["print"].alias(nxt))
    return add_fingerprint(paired, F.col("edited"), "edited_fingerprint").select(
        *rest, "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col(nxt)).alias("near_next"))
