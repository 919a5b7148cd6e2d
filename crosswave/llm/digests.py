"""Digests of lists that are too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_of_lists(rows: DataFrame, key: list[str], list_col: str, name: str) -> DataFrame:
    """(*key, name): lowercase hex SHA-256 of each key's numbers, joined by commas.

    ``rows`` holds each key's list in one or more pieces that follow each other by their first
    numbers. A digest takes its input in order, so the pieces of a key go through one task, one
    piece at a time. Keys are whole numbers; lists are not empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            keys = zip(*[c.to_pylist() for c in batch.columns[:-1]], strict=True)
            for at, own in enumerate(keys):
                piece = ",".join(map(str, batch.column(len(key))[at].as_py())).encode()
                if own == now:
                    state.update(b"," + piece)
                    continue
                if now is not None:
                    out.append((*now, state.hexdigest()))
                now, state = own, hashlib.sha256(piece)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*key, name])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, state.hexdigest())], [*key, name])

    pieces = rows.select(*[F.col(k).cast("bigint").alias(k) for k in key], list_col)
    in_order = pieces.repartition(*key).sortWithinPartitions(*key, F.element_at(list_col, 1))
    return in_order.mapInArrow(digest, ", ".join(f"{k} bigint" for k in key) + f", {name} string")
