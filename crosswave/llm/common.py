"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words: space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` except those that a result column of the same name replaces."""
    drop = {n.lower() for n in names}
    return [col(c) for c in df.columns if c.lower() not in drop]


def with_text(docs: DataFrame, text_col: str, *replaced: str) -> tuple[DataFrame, int, int]:
    """What a Python worker needs to add result columns: (rows, number of columns that stay, place of the text).

    The text is sent once. Only where a result column replaces it does it follow the columns that stay.
    """
    rest = docs.select(*without(docs, *replaced))
    at = [i for i, c in enumerate(rest.columns) if c.lower() == text_col.lower()]
    if at:
        return rest, len(rest.columns), at[0]
    (name,) = unused_names(rest, "text_to_read")
    return docs.select(*without(docs, *replaced), col(text_col).alias(name)), len(rest.columns), len(rest.columns)


def text_of(name: str) -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(col(name), F.lit(""))


def in_learning_part(doc_id: str) -> Column:
    """True for the four fifths of the documents from which classifiers may learn."""
    return F.crc32(F.coalesce(col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 != 0


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, how: str = "inner") -> DataFrame:
    """Join each row to its group (one row for each ``key``, with the group's ``size``) without a hot task.

    Fewer than 1000 groups can hold more than a thousandth of the ``total`` rows each, so these
    are broadcast and their rows stay where they are. All others are shuffled by key.
    """
    hot = groups.filter(F.col(size) * 1000 > total)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups, key, how)
    return rows.join(F.broadcast(hot), key).unionByName(others)
