"""Wave files on disk: discovery and per-wave wide files.

Waves arrive as one file per wave in a folder named by the archive ID. Discovery
lists file names only (``binaryFile`` without selecting ``content``), so no data
is read. Each wide wave file keeps its own schema; variable and value labels live
in the column metadata and are lifted into long tables right after the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswave.sources.tables import DICTIONARY


class WaveFileError(ValueError):
    """A wave folder holds more than one data file."""


def discover_wave_files(spark: SparkSession, root: str, suffix: str = ".parquet") -> DataFrame:
    """One row per wave folder with exactly one data file: archive_id, path.

    A data file's name starts with its folder's name and ends in ``suffix``. Only
    file listings are read. A folder with two data files raises ``WaveFileError``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
        .select("path")
    )
    parts = F.split(F.col("path"), "/")
    folder = F.element_at(parts, -2)
    name = F.element_at(parts, -1)
    files = listing.select(
        folder.alias("archive_id"), F.regexp_replace("path", "^file:", "").alias("path"), name.alias("_name")
    ).where(F.col("_name").startswith(F.col("archive_id")) & F.col("_name").endswith(suffix))
    counted = files.groupBy("archive_id").agg(F.count("*").alias("n"), F.min("path").alias("path"))
    bad = counted.where("n > 1").select("archive_id").limit(5).collect()
    if bad:
        raise WaveFileError("waves with more than one data file: " + ", ".join(r["archive_id"] for r in bad))
    return counted.select("archive_id", "path")


def read_wave(spark: SparkSession, path: str) -> DataFrame:
    """One wave file with its own schema, unchanged."""
    return spark.read.parquet(path)


def codebook_short(schema: T.StructType, archive_id: str, skip: Sequence[str] = ("row_pos",)) -> list[tuple]:
    """Name and label of each column of a wave, from metadata only (no data scan).

    Unlabelled columns get a null label, so names and labels never fall out of step.
    """
    out = []
    pos = 0
    for field in schema.fields:
        if field.name in skip:
            continue
        pos += 1
        out.append((archive_id, pos, field.name, field.metadata.get("label")))
    return out


def _of_each_wave(waves: DataFrame, describe: Callable[[str, str], list[tuple]]) -> list[tuple]:
    """The rows that ``describe`` gives for each wave's archive_id and path, in order; several waves are opened at once."""
    found = waves.orderBy("archive_id").collect()
    with ThreadPoolExecutor(max_workers=16) as pool:
        return [row for rows in pool.map(lambda r: describe(r["archive_id"], r["path"]), found) for row in rows]


def codebook_short_table(spark: SparkSession, waves: DataFrame) -> DataFrame:
    """codebook_short over discovered waves (archive_id, path); reads footers only."""
    rows = _of_each_wave(waves, lambda wave, path: codebook_short(spark.read.parquet(path).schema, wave))
    return spark.createDataFrame(rows, DICTIONARY)


def describe_waves(spark: SparkSession, waves: DataFrame, selected: Sequence[str] | None = None) -> DataFrame:
    """What loading the selected waves gives: one row per wave and column with its type and row count.

    Unselected waves are never opened. The row count comes from file footers.
    """
    wanted = waves if selected is None else waves.where(F.col("archive_id").isin(list(selected)))

    def describe(wave: str, path: str) -> list[tuple]:
        df = spark.read.parquet(path)
        n = df.count()
        return [(wave, i, field.name, field.dataType.simpleString(), n) for i, field in enumerate(df.schema.fields, start=1)]

    rows = _of_each_wave(wanted, describe)
    schema = "archive_id string, col_pos int, col_name string, col_type string, n_rows bigint"
    return spark.createDataFrame(rows, schema)


def wave_to_cells(wave: DataFrame, archive_id: str, key: str = "row_pos") -> DataFrame:
    """Unpivot one wide wave into long cells (archive_id, row_pos, var_name, num_code, str_code)."""
    cols = [c for c in wave.columns if c != key]
    numeric = {f.name for f in wave.schema.fields if isinstance(f.dataType, T.NumericType)}
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("var_name"),
            (F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")).alias("num_code"),
            (F.lit(None).cast("string") if c in numeric else F.col(f"`{c}`").cast("string")).alias("str_code"),
        )
        for c in cols
    ])
    return wave.select(F.lit(archive_id).alias("archive_id"), F.col(key).cast("bigint").alias("row_pos"),
                       F.explode(pairs).alias("_c")).select("archive_id", "row_pos", "_c.*")


def labels_from_metadata(schema: T.StructType, archive_id: str) -> list[tuple]:
    """Value labels stored under ``value_labels`` in column metadata, as long rows."""
    out = []
    for field in schema.fields:
        for code, text in (field.metadata.get("value_labels") or {}).items():
            out.append((archive_id, field.name, str(code), text))
    return out


def missing_from_metadata(schema: T.StructType, archive_id: str) -> list[tuple]:
    """Declared user-missing codes (``missing_values`` in column metadata) as (archive_id, var_name, code).

    Pass them to :func:`crosswave.operators.cells.strip_labels`, which turns those codes into null.
    """
    out = []
    for field in schema.fields:
        for code in field.metadata.get("missing_values") or []:
            out.append((archive_id, field.name, str(code)))
    return out
