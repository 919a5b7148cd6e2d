"""Find what is nearly equal: interviews with a few altered answers, labels with a few altered characters.

Both look up candidates by something that near copies must share, and compare only those.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.operators.cells import RESPONDENT_KEY, assign_case_ids, respondents, with_value_code
from crosswave.operators.upkeep import VARIABLE
from crosswave.session import materialize

SHARED_PARTS = 3
PAGE = 16


# ----- interviews ------------------------------------------------------------------------------


def answer_sheets(cells: DataFrame, questions: DataFrame) -> DataFrame:
    """(archive_id, caseid, sheet): each respondent's codes, one for every question of the wave in name order.

    ``questions`` lists (archive_id, var_name, is_country). A code is held as its 64-bit hash; an absent cell is a null code.
    Respondents who answered nothing but the country are left out.

    Questions are gathered ``PAGE`` at a time, so that no row has a column for every question of a large wave.
    """
    in_wave = Window.partitionBy("archive_id").orderBy("var_name")
    placed = F.broadcast(questions.withColumn("place", F.row_number().over(in_wave) - 1))
    answered = with_value_code(cells.join(placed, VARIABLE)).where(F.col("value_code").isNotNull()).select(
        *RESPONDENT_KEY, "is_country", F.floor(F.col("place") / PAGE).cast("int").alias("page"), (F.col("place") % PAGE).alias("line"), F.xxhash64("value_code").alias("code"))
    lines = [F.max(F.when(F.col("line") == i, F.col("code"))).alias(f"line_{i}") for i in range(PAGE)]
    pages = answered.groupBy(*RESPONDENT_KEY, "page").agg(F.min("is_country").alias("only_country"), *lines)
    given = pages.select(*RESPONDENT_KEY, "only_country", F.struct("page", F.array(*[f"line_{i}" for i in range(PAGE)]).alias("lines")).alias("page")).groupBy(
        *RESPONDENT_KEY).agg(F.map_from_entries(F.collect_list("page")).alias("pages"), F.min("only_country").alias("only_country"))
    asked = F.broadcast(questions.groupBy("archive_id").agg(F.count("*").cast("int").alias("asked")))
    blank = F.array_repeat(F.lit(None).cast("bigint"), PAGE)
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.floor((F.col("asked") - 1) / PAGE).cast("int")), lambda p: F.coalesce(F.try_element_at("pages", p), blank)))
    sheets = given.where(~F.col("only_country")).join(asked, "archive_id").select(*RESPONDENT_KEY, F.slice(every, F.lit(1), F.col("asked")).alias("sheet"))
    people = assign_case_ids(materialize(respondents(cells), "respondents"))
    return people.join(sheets, RESPONDENT_KEY).select("archive_id", "caseid", "sheet")


def _equal_codes(a: str, b: str) -> Column:
    """In how many places two sheets have equal codes, null equal to null."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same))


def _part_hashes(sheet: str, altered: int) -> Column:
    """A hash of each of the ``altered`` + 3 parts to which a sheet is dealt."""
    parts = altered + SHARED_PARTS

    def part(p: int) -> Column:
        return F.filter(sheet, lambda _, i: i % parts == p)

    return F.array(*[F.xxhash64(part(p)) for p in range(parts)])


def _part_keys(hashes: str, altered: int) -> Column:
    """Keys of a sheet, at least one of which two sheets share if at most ``altered`` codes differ.

    At most ``altered`` of the parts in ``hashes`` can differ, so three are equal; each choice of three parts gives a key.
    """
    chosen = combinations(range(altered + SHARED_PARTS), SHARED_PARTS)
    return F.array(*[F.xxhash64(F.lit(str(c)), *[F.col(hashes)[p] for p in c]) for c in chosen])


def near_identical_interviews(cells: DataFrame, questions: DataFrame, share: float = 0.9) -> DataFrame:
    """Respondents of one wave whose codes equal another's in at least ``share`` of the questions.

    ``questions`` is that of :func:`answer_sheets`. Result: archive_id, caseid, ``n_similar`` (how
    many others are near-identical), ``closest_caseid`` (the one with the most equal codes, the
    smallest case number among several) and ``share`` of equal codes with it.

    Equal sheets are counted first and compared once. A key holds different sheets that share most
    of their codes, so what it can hold is limited by the answers to the remaining questions.
    """
    numbered = materialize(answer_sheets(cells, questions), "answer-sheets")
    copies = numbered.groupBy("archive_id", "sheet").agg(F.min("caseid").alias("first"), F.count("*").alias("n"))
    sheets = materialize(copies.withColumn("least", F.ceil(F.round(F.size("sheet") * F.lit(share), 6)).cast("int")), "different-sheets")
    sizes = [r[0] for r in sheets.select(F.size("sheet") - F.col("least")).distinct().collect()]  # a few numbers
    hashes = keys = F.lit(None).cast("array<bigint>")
    for altered in sizes:
        if altered:
            of_size = F.size("sheet") - F.col("least") == altered
            hashes = F.when(of_size, _part_hashes("sheet", altered)).otherwise(hashes)
            keys = F.when(F.col("altered") == altered, _part_keys("hashes", altered)).otherwise(keys)
    # Parts are hashed once for all keys that they are in.
    hashed = sheets.select("archive_id", F.col("first").alias("a"), (F.size("sheet") - F.col("least")).alias("altered"), hashes.alias("hashes"))
    filed = hashed.select("archive_id", "a", F.explode(keys).alias("key"))
    shared = filed.groupBy("archive_id", "key").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    filed = materialize(filed.join(shared, ["archive_id", "key"], "left_semi"), "sheet-keys")
    pairs = filed.join(filed.withColumnRenamed("a", "b"), ["archive_id", "key"]).where("a < b").select("archive_id", "a", "b").distinct()

    def side(name: str) -> DataFrame:
        return sheets.select("archive_id", F.col("first").alias(name), F.col("sheet").alias(f"sheet_{name}"), F.col("n").alias(f"n_{name}"), "least")

    alike = materialize(
        pairs.join(side("a"), ["archive_id", "a"]).join(side("b").drop("least"), ["archive_id", "b"])
        .withColumn("equal", _equal_codes("sheet_a", "sheet_b")).where("equal >= least").select("archive_id", "a", "b", "n_a", "n_b", "equal"), "near-sheets")
    both = alike.select("archive_id", F.col("a").alias("first"), F.col("b").alias("other"), F.col("n_b").alias("others"), "equal").unionByName(
        alike.select("archive_id", F.col("b").alias("first"), F.col("a").alias("other"), F.col("n_a").alias("others"), "equal"))
    near = both.groupBy("archive_id", "first").agg(F.sum("others").alias("others"), F.min_by(F.struct("other", "equal"), F.struct(-F.col("equal"), "other")).alias("best"))
    members = materialize(
        numbered.join(sheets.drop("least"), ["archive_id", "sheet"]).select("archive_id", "caseid", "first", "n", F.size("sheet").alias("size")), "sheet-members")
    second = members.where("caseid > first").groupBy("archive_id", "first").agg(F.min("caseid").alias("second"))
    found = members.join(near, ["archive_id", "first"], "left").join(second, ["archive_id", "first"], "left").where("n > 1 or others > 0")
    twin = F.when(F.col("caseid") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return found.select(
        "archive_id", "caseid", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_similar"),
        F.when(F.col("n") > 1, twin).otherwise(F.col("best")["other"]).alias("closest_caseid"),
        F.when(F.col("n") > 1, 1.0).otherwise(F.col("best")["equal"] / F.col("size")).alias("share"))


# ----- labels ------------------------------------------------------------------------------------


def compared_label(label: str | Column) -> Column:
    """A label in lower case, without outer white space and with single spaces."""
    return F.lower(F.regexp_replace(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def reworded_questions(dictionary: DataFrame, share: float = 0.2) -> DataFrame:
    """Pairs of labels that differ by at most ``share`` of the longer one's characters and never meet in a wave.

    Labels are compared as :func:`compared_label` gives them. ``distance`` is the fewest single
    characters to insert, delete or replace. Result: label_a, label_b (in text order), distance,
    waves_a, waves_b (waves with each label).

    One edit changes at most two pairs of neighbouring characters. So labels this close share most
    of these pairs, and at least one among the rarest of each. Only labels that share such a rare
    pair are compared in full.
    """
    if not 0 <= share < 0.5:
        raise ValueError("share must be at least 0 and below 0.5")
    labels = materialize(
        dictionary.where(F.col("var_label").isNotNull()).groupBy("var_label").agg(F.collect_set("archive_id").alias("waves"))
        .withColumn("text", compared_label("var_label")), "labels")
    texts = labels.select("text", F.char_length("text").alias("size")).distinct()
    padded = F.concat(F.lit("\0"), "text")
    spots = texts.where("size > 0").select("text", "size", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("at"))
    grams = spots.select("text", "size", F.substring(padded, F.col("at"), F.lit(2)).alias("gram"))
    # The second "th" of a label is another gram than the first, so that repeats are counted.
    counted = grams.groupBy("text", "size", "gram").agg(F.count("*").alias("n")).select(
        "text", "size", F.explode(F.transform(F.sequence(F.lit(1), F.col("n").cast("int")), lambda i: F.struct("gram", i.alias("i")))).alias("gram"))
    common = counted.groupBy("gram").agg(F.count("*").alias("df"))
    ranked = counted.join(common, "gram").groupBy("text", "size").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams"))
    rarest = F.slice("grams", F.lit(1), F.floor(F.col("size") * F.lit(2 * share) + 1e-9).cast("int") + 1)
    filed = materialize(ranked.select("text", "size", F.explode(rarest).alias("g")).select("text", "size", "g.gram"), "label-grams")
    other = filed.select(F.col("text").alias("text_b"), F.col("size").alias("size_b"), "gram")
    most = F.floor(F.greatest("size", "size_b") * F.lit(share) + 1e-9).cast("int")
    near = filed.join(other, "gram").where((F.col("text") < F.col("text_b")) & (F.abs(F.col("size") - F.col("size_b")) <= most)).select(
        "text", "text_b", most.alias("most")).distinct().withColumn("distance", F.levenshtein("text", "text_b")).where("distance <= most")
    both = near.select("text", "text_b", "distance").unionByName(near.select(F.col("text_b").alias("text"), F.col("text").alias("text_b"), "distance")).unionByName(
        texts.select("text", F.col("text").alias("text_b"), F.lit(0).alias("distance")))
    first = labels.select(F.col("var_label").alias("label_a"), F.col("waves").alias("in_a"), "text")
    second = labels.select(F.col("var_label").alias("label_b"), F.col("waves").alias("in_b"), F.col("text").alias("text_b"))
    pairs = first.join(both, "text").join(second, "text_b").where((F.col("label_a") < F.col("label_b")) & ~F.arrays_overlap("in_a", "in_b"))
    return pairs.select("label_a", "label_b", "distance", F.size("in_a").cast("bigint").alias("waves_a"), F.size("in_b").cast("bigint").alias("waves_b"))
