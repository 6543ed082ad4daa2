"""Versioned tables: replaced partitions, repeated merges and writes that stop halfway."""

import pytest
from pyspark.sql import functions as F

from barline.sources import tables as T

DDL = "feed long, hour int, value double"


@pytest.fixture
def rows(spark):
    return lambda *r: spark.createDataFrame(r, DDL)


def content(spark, path):
    return sorted(tuple(r) for r in T.read_table(spark, path, DDL).collect())


def test_writes_replace_partitions_and_merges_repeat(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    assert not T.table_exists(spark, path) and content(spark, path) == []
    T.write_table(rows((1, 0, 1.0), (1, 1, 1.0), (2, 0, 5.0)), path, ["feed"])
    T.write_table(rows((1, 0, 2.0)), path, ["feed"])
    assert content(spark, path) == [(1, 0, 2.0), (2, 0, 5.0)]
    for _ in range(2):
        T.merge_by_key(spark, rows((2, 0, 6.0), (2, 1, 7.0), (3, 0, 8.0)), path, ["feed", "hour"], ["feed"], DDL)
        assert content(spark, path) == [(1, 0, 2.0), (2, 0, 6.0), (2, 1, 7.0), (3, 0, 8.0)]


def test_a_stopped_merge_leaves_the_table_whole(spark, rows, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    T.write_table(rows((1, 0, 1.0), (1, 1, 1.0)), path, ["feed"])
    batch = rows((1, 1, 9.0))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        # All files are written, but the snapshot that names them isn't.
        broken.setattr(T, "_snapshots", lambda *a, real=T._snapshots, calls=[]: calls.append(1) or (real(*a) if len(calls) < 2 else stop()))
        with pytest.raises(KeyboardInterrupt):
            T.merge_by_key(spark, batch, path, ["feed", "hour"], ["feed"], DDL)
    assert content(spark, path) == [(1, 0, 1.0), (1, 1, 1.0)]
    T.merge_by_key(spark, batch, path, ["feed", "hour"], ["feed"], DDL)
    assert content(spark, path) == [(1, 0, 1.0), (1, 1, 9.0)]


def test_whole_and_empty_tables(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    T.write_table(rows((1, 0, 1.0)), path)
    T.write_table(rows((2, 0, None)), path)
    assert content(spark, path) == [(2, 0, None)]
    T.write_table(rows((2, 0, None)).limit(0), path)
    assert T.table_exists(spark, path) and content(spark, path) == []


def test_a_merge_deals_its_rows_evenly_over_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    hours = lambda lo, hi, value: spark.range(lo, hi).selectExpr("1L feed", "int(id) hour", f"double({value}) value")
    T.write_table(hours(0, 3000, 1).unionByName(hours(0, 1, 1)), path, ["feed"])
    monkeypatch.setattr(T, "MERGED_ROWS", 500)
    sizes, write = [], T.write_table

    def watched(df, *args):
        sizes.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        write(df, *args)

    monkeypatch.setattr(T, "write_table", watched)
    T.merge_by_key(spark, hours(2000, 4000, 2).unionByName(hours(3999, 4000, 2)), path, ["feed", "hour"], ["feed"], DDL)
    # Rows whose key is not sent again stay as they are, the repeated hour too.
    assert content(spark, path) == sorted([(1, 0, 1.0)] + [(1, h, 1.0 if h < 2000 else 2.0) for h in range(4000)])
    assert max(sizes) < 1000
