"""Ingest harvested answer cells: validate against the dictionary and quarantine bad rows.

A cell is bad when its (archive_id, var_name) is not in the dictionary, when it
sets both ``num_code`` and ``str_code``, or when ``num_code`` is NaN or infinite.
Exact repeats are kept once. Clean cells are written partitioned by archive_id,
bad ones to a quarantine table with the reason, and the counts of rows read,
clean, quarantined and repeated are recorded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosswave.session import distinct_in_wave_files
from crosswave.sources.tables import ANSWER_CELLS, read_table


def classify_cells(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cells with a ``reason`` column, null for a clean cell.

    The dictionary's variable list is small (one row per wave and variable) and is
    joined as a flag table.
    """
    known = dictionary.select("archive_id", "var_name").distinct().withColumn("_known", F.lit(True))
    j = cells.join(F.broadcast(known), ["archive_id", "var_name"], "left")
    inf = F.col("num_code").isin(float("inf"), float("-inf"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_variable"))
        .when(F.col("num_code").isNotNull() & F.col("str_code").isNotNull(), F.lit("both_codes"))
        .when(F.isnan("num_code"), F.lit("nan_code"))
        .when(inf, F.lit("infinite_code"))
    )
    return j.withColumn("reason", reason).drop("_known")


def clean_cells(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*ANSWER_CELLS.names)


def quarantined_cells(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*ANSWER_CELLS.names, "reason")


def ingest_answer_cells(spark: SparkSession, path: str, dictionary: DataFrame, out_dir: str,
                        mode: str = "errorifexists") -> dict:
    """Read with the declared schema, write clean and quarantined cells, return the counts.

    ``mode`` is Spark's save mode for the outputs; re-running into fresh folders gives the same result.
    """
    raw = read_table(spark, path, ANSWER_CELLS)
    classified = classify_cells(raw, dictionary)
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    clean, bad, n = Observation(), Observation(), F.count(F.lit(1)).alias("n")  # rows are counted as they are written
    distinct_in_wave_files(clean_cells(classified), "row_pos").observe(clean, n).write.mode(mode).partitionBy("archive_id").parquet(clean_path)
    quarantined_cells(classified).distinct().observe(bad, n).write.mode(mode).parquet(quarantine_path)
    n_read, n_clean, n_quarantined = raw.count(), clean.get["n"], bad.get["n"]
    counts = {
        "read": n_read,
        "clean": n_clean,
        "quarantined": n_quarantined,
        "repeated": n_read - n_clean - n_quarantined,
    }
    spark.createDataFrame([counts]).write.mode(mode).json(os.path.join(out_dir, "counts"))
    return {"clean_path": clean_path, "quarantine_path": quarantine_path, "counts": counts}
