"""Latency stamps: appending a finish time and parsing ``start,end`` lines."""

from __future__ import annotations

import re
import time

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_FIELD = "^-?[0-9]+\\z"


def _wall_clock_ms(s: pd.Series) -> pd.Series:
    return pd.Series([int(time.time() * 1000)] * len(s), dtype="int64")


def processing_clock(anchor: Column | str) -> Column:
    """Wall-clock epoch milliseconds read on the executor per Arrow batch.

    Unlike ``current_timestamp()``, which is fixed once per micro-batch, this
    clock moves while a batch is processed, so stamps reflect when each slice
    of rows was handled.  ``anchor`` is any column of the rows being stamped.
    """
    fn = F.pandas_udf(_wall_clock_ms, T.LongType()).asNondeterministic()
    return fn(F.col(anchor) if isinstance(anchor, str) else anchor)


def stamp(c: Column | str, clock: Column | None = None, sep: str = ",") -> Column:
    """Text ``<c><sep><finish_ms>``; ``clock`` defaults to :func:`processing_clock`."""
    c = F.col(c) if isinstance(c, str) else c
    clock = clock if clock is not None else processing_clock(c)
    return F.concat(F.coalesce(c.cast("string"), F.lit("")), F.lit(sep), clock.cast("string"))


def parse_epoch_ms(c: Column | str) -> Column:
    """A base-10 integer read from text; null when the text is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("bigint"))


def duration_fields(c: Column | str, sep: str = ",") -> Column:
    """Struct ``start_ms, end_ms, delay_ms`` of a ``start<sep>end`` line, or null.

    A line is valid when, after splitting at every separator and dropping
    trailing empty fields, exactly two fields remain, each an optional ``-``
    followed only by ASCII digits, and both values and their difference fit
    in 64 bits.  So ``1,2,`` is valid while ``1,``, `` 1,2`` and ``1,2,3`` are
    not.
    """
    c = F.col(c) if isinstance(c, str) else c
    esc = re.escape(sep)
    fields = F.split(F.regexp_replace(c, f"(?:{esc})+\\z", ""), esc, -1)
    first = F.try_element_at(fields, F.lit(1))
    second = F.try_element_at(fields, F.lit(2))
    start = F.when(first.rlike(INTEGER_FIELD), first.try_cast("bigint"))
    end = F.when(second.rlike(INTEGER_FIELD), second.try_cast("bigint"))
    delay = F.try_subtract(end, start)
    ok = (F.size(fields) == 2) & start.isNotNull() & end.isNotNull() & delay.isNotNull()
    return F.when(ok, F.struct(start.alias("start_ms"), end.alias("end_ms"),
                               delay.alias("delay_ms")))
