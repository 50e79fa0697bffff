"""Batch writers for text, delimited and document files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def delimited_line(df: DataFrame, sep: str = "\t", columns: list[str] | None = None) -> Column:
    """One text line per row: the columns joined by ``sep``, nulls as empty fields."""
    cols = columns or df.columns
    return F.concat_ws(sep, *[_field(c) for c in cols])


def tuple_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One text line per row in tuple style: ``(a,b)``."""
    cols = columns or df.columns
    return F.concat(F.lit("("), F.concat_ws(",", *[_field(c) for c in cols]), F.lit(")"))


def write_text(df: DataFrame, path: str, style: str = "tuple", sep: str = ",",
               mode: str = "errorifexists") -> None:
    """Write each row as one line of text: ``(a,b)`` (tuple) or ``a<sep>b``.

    By default an existing output folder is an error, never replaced.
    """
    line = tuple_line(df) if style == "tuple" else delimited_line(df, sep)
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                    max_records_per_file: int | None = None) -> None:
    """Write rows as delimited text with no quoting; nulls become empty fields.

    By default an existing output folder is an error, never replaced.
    """
    writer = df.select(delimited_line(df, sep).alias("value")).write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(path)


def write_documents(df: DataFrame, target: str, format: str = "json",
                    options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Save rows as documents of a collection (JSON lines by default).

    ``options`` carries write settings such as compression or, for a
    document-store connector given as ``format``, its write concern.
    """
    df.write.format(format).options(**(options or {})).mode(mode).save(target)


def preview(df: DataFrame, n: int = 10, checkpoint: str | None = None):
    """Print up to ``n`` rows; for a stream, start a console sink printing each batch.

    Returns the streaming query for a stream (the caller stops it), else None.
    """
    if df.isStreaming:
        writer = df.writeStream.format("console").option("numRows", str(n)).option(
            "truncate", "false")
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.show(n, truncate=False)
    return None
