"""Exports delivered as ZIP archives: their rows, and which archives had none to read.

Archives arrive as rows of a table. Spark deals them out, and each task unpacks
its own in memory; an archive holds a week of one feed at most. Deliveries of
one name replace each other, so the last readable one counts.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.sources.market import export_schema

MEMBER = "merged_fix_to_hour.csv"


def _unpack(content: bytes | None, member: str) -> tuple[str, bytes | None]:
    """What an archive is worth, ``read``, ``missing`` or ``damaged``, and the member's bytes."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            if member not in archive.namelist():
                return "missing", None
            return "read", archive.read(member)
    except (zipfile.BadZipFile, EOFError, OSError):
        return "damaged", None


def archive_report(archives: DataFrame, member: str = MEMBER) -> DataFrame:
    """archive_id, name, received_at, state (read, missing, damaged), and whether its rows are the ones used."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["state"] = [_unpack(content, member)[0] for content in rows["content"]]
            yield rows.drop(columns="content")

    states = archives.select("archive_id", "name", "received_at", "content").mapInPandas(
        run, "archive_id bigint, name string, received_at timestamp, state string"
    )
    last = Window.partitionBy("name", "state").orderBy(F.desc("received_at"), F.desc("archive_id"))
    used = (F.col("state") == "read") & (F.row_number().over(last) == 1)
    return states.withColumn("used", used)


def archived_export(archives: DataFrame, report: DataFrame, member: str = MEMBER) -> DataFrame:
    """Rows of the archives that ``report`` marks as used, with the columns of the merged export.

    Columns are found by name in whatever order an archive lists them; a column
    that an archive lacks is null.
    """
    schema = export_schema()
    numbers = [f.name for f in schema if isinstance(f.dataType, T.DoubleType)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                # An empty cell is missing, one with empty quotes holds an empty text.
                text = io.StringIO(_unpack(content, member)[1].decode(), newline="")
                header, *lines = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
                rows = pd.DataFrame(lines, columns=header, dtype=object).reindex(columns=schema.names)
                rows["feed_id"] = rows["feed_id"].astype("int64")
                rows[numbers] = rows[numbers].astype("float64")
                yield rows.astype(object).where(rows.notna(), None)

    chosen = report.filter("used").select("archive_id")
    return archives.join(chosen, "archive_id", "left_semi").select("content").mapInPandas(run, schema)
