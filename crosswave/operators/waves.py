"""Wave-level metadata: fieldwork dates parsed once per wave and attached by broadcast.

``wave_metadata`` has one row per wave, so the parsed table is tiny and every
attachment to respondents is a broadcast join that never changes the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.fieldwork import fieldwork_columns


def fieldwork(wave_metadata: DataFrame) -> DataFrame:
    """archive_id, wave, timeframe, month1, month2, year, end_year, mid_survey per wave."""
    cols = fieldwork_columns(F.col("timeframe"))
    return wave_metadata.select("archive_id", "wave", "timeframe", *[v.alias(k) for k, v in cols.items()])


def first_year(timeframe: str = "timeframe"):
    """The first 4-digit number of a fieldwork text, as an integer."""
    return F.regexp_extract(F.col(timeframe), r"(?<![0-9])([0-9]{4})(?![0-9])", 1).try_cast("int")


def attach_wave_metadata(df: DataFrame, wave_metadata: DataFrame,
                         columns: tuple[str, ...] = ("year", "wave", "mid_survey", "timeframe")) -> DataFrame:
    """Add parsed wave columns by archive_id; waves absent from the metadata get nulls."""
    fw = fieldwork(wave_metadata).select("archive_id", *columns).dropDuplicates(["archive_id"])
    return df.join(F.broadcast(fw), "archive_id", "left")
