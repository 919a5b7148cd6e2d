"""Operators on the long answer cells: one row per respondent and variable.

The cells are the fact table and grow with the data. Everything here keeps the
work distributed:

- harvest repeats are removed by a shuffle on the cell key, which spreads evenly
  even when one wave holds a large share of the rows;
- respondents are numbered per wave without a wave-wide window: row positions are
  cut into bounded blocks, each block is numbered locally and shifted by the
  running count of the earlier blocks of its wave;
- the wide views (one column per role or target) are a single ``groupBy`` on the
  respondent with one conditional aggregate per column, so the map side combines
  a respondent's cells before anything is shuffled;
- respondents are counted as bits: 64 neighbours of a wave share a number, in which a repeated cell
  sets the same bit again. So counts need no shuffle of single cells to remove repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.codes import canonical_code, named, nan_to_null
from crosswave.session import materialize

CELL_KEY = ["archive_id", "row_pos", "var_name"]
RESPONDENT_KEY = ["archive_id", "row_pos"]

# Row positions per numbering block; bounds the rows one task sorts when numbering.
CASE_BLOCK = 1 << 20


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Cells with harvest repeats removed (repeats are exact copies of their key)."""
    return cells.dropDuplicates(CELL_KEY)


def with_value_code(cells: DataFrame) -> DataFrame:
    """Add the canonical code ``value_code`` of each cell."""
    return cells.withColumn("value_code", canonical_code("num_code", "str_code"))


def coded_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with their canonical code: archive_id, row_pos, var_name, value_code.

    Repeats are exact copies, so they are removed before the codes are written as text.
    """
    return with_value_code(cells.select(*CELL_KEY, "num_code", "str_code").distinct()).select(*CELL_KEY, "value_code")


def strip_labels(cells: DataFrame, missing: DataFrame | None = None) -> DataFrame:
    """Raw canonical codes, with declared user-missing codes turned into null.

    ``missing`` lists (archive_id, var_name, value_code) triples; it is a
    declaration, bounded by the dictionary, and is broadcast.
    """
    coded = coded_cells(cells)
    if missing is None:
        return coded
    flags = missing.select("archive_id", "var_name", "value_code").distinct().withColumn("_missing", F.lit(True))
    joined = coded.join(F.broadcast(flags), ["archive_id", "var_name", "value_code"], "left")
    return joined.select(
        *CELL_KEY,
        F.when(F.col("_missing").isNull(), F.col("value_code")).alias("value_code"),
    )


def respondent_marks(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Who has a row for each combination of ``by``: ``block``, 64 neighbouring row positions, and their bits ``marks``.

    ``F.bit_count("marks")`` counts distinct respondents if ``by`` includes archive_id. Marks of
    several tables are joined by ``F.bit_or``, however often a row occurs in them.
    """
    bit = F.expr("shiftleft(1L, cast(row_pos & 63 as int))")
    marked = cells.select(*by, F.shiftright("row_pos", 6).alias("block"), F.coalesce(bit, F.lit(1)).alias("marks"))
    return join_marks(marked, by)


def join_marks(marked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of :func:`respondent_marks` with one row for each combination and block."""
    return marked.groupBy(*by, "block").agg(F.bit_or("marks").alias("marks"))


def respondents(cells: DataFrame) -> DataFrame:
    """Distinct respondents (archive_id, row_pos)."""
    return cells.select(*RESPONDENT_KEY).distinct()


def assign_case_ids(people: DataFrame, block: int = CASE_BLOCK) -> DataFrame:
    """Add ``caseid``: 1 plus the number of smaller row positions of the same wave.

    ``people`` holds distinct (archive_id, row_pos) rows plus any other columns.
    A block holds at most ``block`` row positions, so the numbering window never
    sorts more than that in one task, however large a wave is. The per-block
    counts are tiny (rows / block) and their running sums give each block's offset.
    """
    b = people.withColumn("_block", F.floor(F.col("row_pos") / F.lit(block)))
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy("archive_id", "_block").orderBy("row_pos"))
    )
    earlier = Window.partitionBy("archive_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        b.groupBy("archive_id", "_block")
        .agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("archive_id", "_block", "_offset")
    )
    return (
        local.join(offsets, ["archive_id", "_block"])
        .withColumn("caseid", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_block", "_local", "_offset")
    )


def case_ids(cells: DataFrame, block: int = CASE_BLOCK) -> DataFrame:
    """archive_id, row_pos, caseid for every distinct respondent of ``cells``."""
    return assign_case_ids(respondents(cells), block)


def role_columns(
    cells: DataFrame,
    role_map: DataFrame,
    columns: dict[str, Column],
    roles: Sequence[str],
    only_roles: bool = False,
    recode: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per respondent of ``cells`` with one column per role.

    ``role_map`` maps (archive_id, var_name) to ``target_var`` and is small (it is
    a dictionary selection), so it is broadcast. ``columns`` gives, per output
    column, the role it reads and the cell expression it takes, e.g.
    ``{"weight": ("weight", nan_to_null("num_code"))}``. Every respondent of
    ``cells`` appears, also those with no cell of any role, unless ``only_roles``:
    then only cells of mapped variables are read, which keeps the aggregation
    (sort-based, as it takes text values) to the mapped share of the cells. ``recode``
    adds columns to these cells that the expressions may use.
    """
    joined = cells.join(F.broadcast(role_map.select("archive_id", "var_name", "target_var")),
                        ["archive_id", "var_name"], "inner" if only_roles else "left")
    return role_values(recode(joined) if recode else joined, columns, roles)


def role_values(answers: DataFrame, columns: dict[str, Column], roles: Sequence[str]) -> DataFrame:
    """One row per respondent of ``answers``, cells with their ``target_var``, with one column per role.

    Texts are gathered by sorting. The cells are dealt out by respondent before, so that what one task
    sorts does not depend on how much of a file it reads.
    """
    aggs = [
        F.max(F.when(F.col("target_var") == F.lit(role), expr)).alias(name)
        for name, (role, expr) in columns.items()
        if role in roles
    ]
    return answers.repartition(*RESPONDENT_KEY).groupBy(*RESPONDENT_KEY).agg(*aggs)


def respondent_roles(cells: DataFrame, role_map: DataFrame, columns: dict[str, Column], roles: Sequence[str],
                     recode: Callable[[DataFrame], DataFrame] | None = None, block: int = CASE_BLOCK) -> DataFrame:
    """Every respondent of ``cells`` with ``caseid`` and one column per role.

    Respondents come from a keys-only distinct that is written once, since numbering
    them reads it twice; role values come from the cells of mapped variables only. Both
    are keyed by (archive_id, row_pos) and joined.
    """
    people = assign_case_ids(materialize(respondents(cells), "respondents"), block)
    values = role_columns(cells, role_map, columns, roles, only_roles=True, recode=recode)
    return people.join(values, RESPONDENT_KEY, "left")


def project_wave_variables(cells: DataFrame, role_map: DataFrame, target: str = "lrscale") -> DataFrame:
    """Mapped columns of each selected wave, one row per respondent.

    id, country and the target code are canonical codes of the role's cell; weight
    is the weight cell's number with NaN as null.
    """
    waves = role_map.select("archive_id").distinct()
    selected = cells.join(F.broadcast(waves), "archive_id", "left_semi")
    code = canonical_code("num_code", "str_code")
    cols = {
        "id": ("id", code),
        "weight": ("weight", nan_to_null("num_code")),
        "country": ("country", code),
        "lr_code": (target, code),
    }
    out = respondents(selected).join(
        role_columns(selected, role_map, cols, ["id", "weight", "country", target], only_roles=True),
        RESPONDENT_KEY, "left",
    )
    return out.select("archive_id", "row_pos", "id", "weight", "country", "lr_code")


def unpivot_responses(projected: DataFrame, role_map: DataFrame, roles: Sequence[tuple[str, str]]) -> DataFrame:
    """Long cells again: one row per respondent and mapped variable, null answers kept.

    ``roles`` pairs a projected column with its role, e.g. ``[("country", "country"),
    ("lr_code", "lrscale")]``. The source variable name of each role per wave comes
    from the broadcast ``role_map``. Extra columns (caseid, id, weight) are carried.
    """
    names = role_map.groupBy("archive_id").agg(
        *[F.max(F.when(F.col("target_var") == F.lit(role), F.col("var_name"))).alias(f"_name_{col}")
          for col, role in roles]
    )
    carried = [c for c in projected.columns if c not in {col for col, _ in roles}]
    pairs = F.array(*[
        F.struct(F.col(f"_name_{col}").alias("var_name"), F.col(col).cast("string").alias("value_code"))
        for col, _ in roles
    ])
    return (
        projected.join(F.broadcast(names), "archive_id")
        .select(*carried, F.explode(pairs).alias("_cell"))
        .where(F.col("_cell.var_name").isNotNull())
        .select(*carried, "_cell.var_name", "_cell.value_code")
    )


def drop_missing_cells(recoded: DataFrame) -> DataFrame:
    """Recoded cells whose source code is not null; null targets stay."""
    return recoded.where(F.col("value_code").isNotNull())


def pivot_targets(
    recoded: DataFrame, targets: Sequence[str], keys: Sequence[str] = ("archive_id", "caseid"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Long recoded cells to one row per respondent and one column per target.

    The target list is passed explicitly, so no job runs to discover it; cells
    with a null target (unmapped) never create a column. ``carry`` columns are
    constant per respondent and are kept.
    """
    mapped = recoded.where(F.col("target_var").isNotNull())
    aggs = [F.max(F.when(F.col("target_var") == F.lit(t), F.col("target_value"))).alias(t) for t in targets]
    aggs += [F.max(c).alias(c) for c in carry]
    return mapped.groupBy(*keys).agg(*aggs).select(*keys, *carry, *targets)


def answered_targets(people: DataFrame, targets: Sequence[str]) -> DataFrame:
    """(archive_id, var): the targets that someone in the wave answered, by the flags ``_has_<target>`` of ``people``."""
    flags = people.groupBy("archive_id").agg(*[F.max(named(f"_has_{t}")).alias(f"_has_{t}") for t in targets])
    return flags.select("archive_id", F.explode(F.array(*[F.when(named(f"_has_{t}"), F.lit(t)) for t in targets])).alias("var")).where(
        F.col("var").isNotNull())


def densify_long(
    respondent_values: DataFrame, wave_targets: DataFrame, targets: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Each respondent gets one row per target of their own wave.

    ``respondent_values`` has one row per respondent with one column per target;
    ``wave_targets`` lists (archive_id, var) pairs and is bounded by the variable
    map, so it is broadcast. Values absent for a respondent are null.
    """
    asked = wave_targets.groupBy("archive_id").agg(*[F.max(F.col("var") == F.lit(t)).alias(f"_asked_{i}") for i, t in enumerate(targets)])
    kept = [named(c) for c in respondent_values.columns if c not in targets]
    cells = F.array(*[F.when(F.col(f"_asked_{i}"), F.struct(F.lit(t).alias("var"), named(t).alias("value"))) for i, t in enumerate(targets)])
    long = respondent_values.join(F.broadcast(asked), "archive_id").select(*kept, F.explode(cells).alias("_c"))
    return long.where(F.col("_c").isNotNull()).select(*kept, "_c.var", "_c.value")
