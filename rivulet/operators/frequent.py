"""Values that make up a large part of their group, found without counting all values.

A first pass keeps a bounded number of counters for each group (Misra and Gries), in
which no frequent value can be missing.  A second pass counts those candidates exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.udfs import merge_groups


def _summary(counts: pd.Series, rows: int, size: int) -> dict:
    """Keep at most ``size`` counters: all are lowered by the greatest one that has no place."""
    if len(counts) > size:
        counts = counts - counts.nlargest(size + 1).iloc[-1]
        counts = counts[counts > 0]
    return {"values": counts.index.tolist(), "counts": counts.tolist(), "total": rows}


def frequent_values(df: DataFrame, group: str, value: str, one_in: int) -> DataFrame:
    """``group, value, count, total``: values found in at least one of ``one_in`` rows of a group.

    ``value`` is a text column.  Rows where it is null count in ``total`` only; a null
    group is a group of its own.
    """
    def summarize(rows: pd.DataFrame) -> dict:
        return _summary(rows[value].value_counts(), len(rows), one_in)

    def merge(parts: pd.DataFrame) -> dict:
        counts = pd.concat([pd.Series(c, index=v, dtype="int64") for v, c in zip(parts["values"], parts["counts"])])
        return _summary(counts.groupby(level=0).sum(), int(parts["total"].sum()), one_in)

    rows = df.select(group, value)
    found = merge_groups(rows, [group], summarize, merge,
                         "values array<string>, counts array<bigint>, total bigint")
    likely = found.select(F.col(group).alias("_group"), F.explode("values").alias("_value"), "total")
    return (rows.join(likely, F.col(group).eqNullSafe(F.col("_group")) & (F.col(value) == F.col("_value")))
            .groupBy(group, value, "total").agg(F.count("*").alias("count"))
            .where(F.col("count") * one_in >= F.col("total")).select(group, value, "count", "total"))
