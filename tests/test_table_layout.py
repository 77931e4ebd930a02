"""Tests for size-based repartitioning before writing a partitioned table."""

from __future__ import annotations

from banklake.session import settings
from banklake.sources.lakehouse import Table
from tests.support import assert_same_rows, local_path

MONTHLY_TABLE = Table("gold", "monthly", partition_by="month", sort_by="id")


def test_write_repartitions_only_tables_below_size_threshold(spark, lake, tmp_path):
    source_dir = str(tmp_path / "100% raw+rows")
    spark.range(600, numPartitions=2).selectExpr(
        "id", "concat('2026-0', id % 3 + 1) AS month"
    ).write.parquet(source_dir)
    source_df = spark.read.parquet(source_dir)
    assert len(lake.write(MONTHLY_TABLE, source_df).inputFiles()) == 3
    with settings(spark, {"spark.banklake.gatherBytes": "100"}):
        stored_df = lake.write(MONTHLY_TABLE, source_df)
    assert len(stored_df.inputFiles()) == 6
    assert_same_rows(stored_df, source_df)


def test_write_size_estimate_excludes_unchanged_partitions(spark, lake):
    source_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS id", "IF(id < 10, '2026-02', '2026-01') AS month"
    )
    stored_df = lake.write(MONTHLY_TABLE, source_df)
    with settings(spark, {"spark.banklake.gatherBytes": "10000"}):
        updated_df = lake.write(
            MONTHLY_TABLE,
            stored_df.filter("month = '2026-02'").repartition(4),
            only_partitions=["2026-02"],
        )
    assert sorted(local_path(file).parent.name for file in updated_df.inputFiles()) == [
        "month=2026-01",
        "month=2026-02",
    ]
