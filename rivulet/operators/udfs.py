"""User functions over DataFrames, run on Arrow batches.

* :func:`flat_map` – a function turning each input row into any number of
  output rows, applied to pandas batches on the executors.
* :func:`apply_groups` – a function consuming or reducing one group at a
  time (grouped map).  Spark gathers each group into one task, so use it
  only for keys whose groups are bounded; pre-aggregate first otherwise.
* :func:`merge_groups` – a user aggregate whose summaries merge, so groups may be
  of any size.
* :func:`cast_columns` – casts that give null for text that does not convert.

Record conversions handed to a reader are
:func:`rivulet.sources.tables.convert_records`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flat_map(df: DataFrame, fn: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Apply ``fn(row_dict) -> list of row dicts`` to every row, in Arrow batches."""
    columns = [f.strip().split(" ")[0].strip("`") for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [r for row in b.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out, columns=columns)
    return df.mapInPandas(run, schema)


def apply_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Apply ``fn`` to each group of rows sharing ``keys`` (grouped map)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


#: Groups whose summaries a task holds at once; summaries merged into one before the last step.
_HELD, _SPREAD = 10_000, 64


def merge_groups(df: DataFrame, keys: list[str], summarize: Callable[[pd.DataFrame], dict],
                 merge: Callable[[pd.DataFrame], dict], schema: str) -> DataFrame:
    """Reduce each group to one row: ``keys`` and the columns of ``schema``.

    ``summarize`` turns some rows of a group into one summary, a dict with the columns
    of ``schema``, and ``merge`` turns several summaries into one.  Every task summarizes
    its own rows first and summaries are merged in two steps, so no task sees all rows
    of a group.  The order of rows and summaries isn't fixed.
    """
    key = F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held = TaskContext.get().partitionId() % _SPREAD, {}
        for batch in batches:
            for k, rows in batch.groupby("_key", sort=False):
                new = summarize(rows)
                held[k] = merge(pd.DataFrame([held[k], new])) if k in held else new
            if len(held) > _HELD:
                yield pd.DataFrame([{"_key": k, "_part": part, **x} for k, x in held.items()])
                held = {}
        if held:
            yield pd.DataFrame([{"_key": k, "_part": part, **x} for k, x in held.items()])

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"_key": rows["_key"].iloc[0], "_part": rows["_part"].iloc[0], **merge(rows)}])

    kind = f"_key string, _part int, {schema}"
    out = (df.withColumn("_key", key).mapInPandas(partial, kind)
           .groupBy("_key", "_part").applyInPandas(merged, kind)
           .groupBy("_key").applyInPandas(merged, kind))
    values = F.from_json("_key", "array<string>")
    return out.select(*[values[i].cast(df.schema[k].dataType).alias(k) for i, k in enumerate(keys)],
                      *[c for c in out.columns if c not in ("_key", "_part")])


def cast_columns(df: DataFrame, type: str, columns: list[str] | None = None) -> DataFrame:
    """Cast columns (all by default) to ``type``; text that does not convert gives null."""
    chosen = set(columns or df.columns)
    return df.select(*[F.col(f"`{c}`").try_cast(type).alias(c) if c in chosen else F.col(f"`{c}`")
                       for c in df.columns])
