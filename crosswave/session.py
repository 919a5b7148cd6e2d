"""Session helpers: a local session for development and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


RESPONDENTS_PER_FILE = 1 << 17


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, split_bytes: str = "2m") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``split_bytes`` caps file splits so that small local files still spread over
    all cores; clusters keep their own (larger) setting.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("crosswave")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", split_bytes)
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    This is the folder in ``spark.checkpoint.dir``, else the context's own checkpoint folder.
    Without either, a local session gets a fresh temporary folder as its checkpoint folder; a
    cluster session stops with an error, since its machines share no temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="crosswave-")
        context.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder, for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage, so a table used by several later steps is computed once, and a lost
    executor does not recompute it. It is read with the written schema: partition values such as
    ``0123`` keep their type and text.
    """
    path = fresh_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


def in_wave_files(df: DataFrame, number: str = "caseid") -> DataFrame:
    """``df`` dealt out so that ``write.partitionBy("archive_id")`` writes few files for each wave.

    ``number`` numbers a wave's respondents or their places in its file. Each ``RESPONDENTS_PER_FILE``
    of them share a file, so no task writes a whole large wave and no wave gets a file from every task.
    """
    return df.repartition("archive_id", F.floor(F.col(number) / F.lit(RESPONDENTS_PER_FILE)))


def distinct_in_wave_files(df: DataFrame, number: str) -> DataFrame:
    """The distinct rows of ``df``, dealt out as by :func:`in_wave_files`.

    Equal rows share a file, so each cell is shuffled once for both.
    """
    filed = df.withColumn("_file", F.floor(F.col(number) / F.lit(RESPONDENTS_PER_FILE)))
    return filed.repartition("archive_id", "_file").distinct().drop("_file")


def number_written_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, read from files that Spark wrote, with each row's place in the written order.

    The column ``name`` counts from 0. Spark reads files by size, so the order of a sorted table
    is lost unless it is taken from the numbers in the file names and the rows' places in them.
    """
    meta = df.metadataColumn("_metadata")

    def number(pattern: str) -> Column:
        return F.regexp_extract("written_file", pattern, 1).try_cast("long")

    in_order = Window.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)"), "written_file")  # one row for each file
    files = (
        df.select(meta["file_name"].alias("written_file")).groupBy("written_file").agg(F.count("*").alias("n"))
        .select("written_file", (F.sum("n").over(in_order) - F.col("n")).alias("written_before")))
    placed = df.withColumns({"written_file": meta["file_name"], name: meta["row_index"]})
    return placed.join(F.broadcast(files), "written_file").withColumn(
        name, F.col(name) + F.col("written_before")).drop("written_file", "written_before")
