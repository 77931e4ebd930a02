"""Tests for table storage, CSV export, scratch directories, publishing and migrations."""

from __future__ import annotations

import codecs
import csv
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from banklake.errors import (
    CatalogConflictError,
    DuplicateKeyError,
    MigrationError,
    MissingInputError,
    PublishError,
)
from banklake.jobs.migration import backfill_amount
from banklake.jobs.publish import publish, publish_dataframes
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import RawData
from banklake.sources.scratch import ScratchDirectory, materialize, tidy_run
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    local_path,
    write_raw_file,
)

UNPARTITIONED_TABLE = Table("silver", "plain", "A plain table")
MONTHLY_TABLE = Table(
    "gold", "monthly", "A table by month", partition_by="month", sort_by="customer_id"
)
# Synthetic strings that cover CSV serialization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    '"',
    '""',
    'a "b", c',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb\r",
    "#x",
    "ação 💳",
    "x" * 50_000,
]


def make_monthly_df(spark, rows: list[tuple]):
    return make_df(spark, "month STRING, customer_id BIGINT", rows)


def test_failed_write_preserves_previous_version(spark, lake):
    lake.write(UNPARTITIONED_TABLE, spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        lake.write(
            UNPARTITIONED_TABLE,
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('stopped'), id) AS id"
            ),
        )
    assert (
        Lakehouse(spark, lake.root, lake.prefix)[UNPARTITIONED_TABLE].count()
        == spark.table(lake.catalog_name(UNPARTITIONED_TABLE)).count()
        == 3
    )

    assert lake.write(UNPARTITIONED_TABLE, spark.range(5)).count() == 5
    assert [
        local_path(directory).name for directory in lake.superseded(UNPARTITIONED_TABLE)
    ] == ["version=1", "version=2"]


def test_uncommitted_files_are_ignored(spark, lake):
    spark.range(3).write.parquet(f"{lake.root}/silver/plain/version=1")
    assert lake.tables() == []
    with pytest.raises(MissingInputError, match="silver.plain, gold.monthly"):
        lake.require([UNPARTITIONED_TABLE, MONTHLY_TABLE])


def test_partition_overwrite_replaces_or_drops_only_selected_partitions(spark, lake):
    before_df = lake.write(
        MONTHLY_TABLE,
        make_monthly_df(
            spark, [("2026-01", 1), ("2026-02", 2), ("2026-03", 3), (None, 4)]
        ),
    )
    after_df = lake.write(
        MONTHLY_TABLE,
        make_monthly_df(spark, [("2026-02", 5)]),
        only_partitions=["2026-02", "2026-03"],
    )
    for df in (after_df, spark.table(lake.catalog_name(MONTHLY_TABLE))):
        assert collect_by_key(df, "customer_id", "month") == {
            1: "2026-01",
            5: "2026-02",
            4: None,
        }
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2


def test_attach_repairs_stale_catalog_entry_after_failed_registration(spark, lake):
    lake.write(MONTHLY_TABLE, make_monthly_df(spark, [("2026-01", 1)]))
    with patch.object(
        Lakehouse, "_register", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        lake.write(
            MONTHLY_TABLE, make_monthly_df(spark, [("2026-01", 2), ("2026-02", 3)])
        )
    assert spark.table(lake.catalog_name(MONTHLY_TABLE)).count() == 1
    lake.attach()
    assert spark.table(lake.catalog_name(MONTHLY_TABLE)).count() == 2


def test_upstream_change_marks_downstream_tables_outdated_until_fully_rebuilt(
    spark, lake
):
    intermediate_table = MONTHLY_TABLE.made_from(UNPARTITIONED_TABLE)
    downstream_table = Table("gold", "top").made_from(intermediate_table)
    df = make_monthly_df(spark, [("2026-01", 1)])
    for table in (UNPARTITIONED_TABLE, intermediate_table, downstream_table):
        lake.write(table, df)
    assert (
        lake.outdated([UNPARTITIONED_TABLE, intermediate_table, downstream_table]) == []
    )
    lake.write(UNPARTITIONED_TABLE, df)
    lake.write(intermediate_table, df, only_partitions=["2026-01"])
    assert lake.outdated(
        [UNPARTITIONED_TABLE, intermediate_table, downstream_table]
    ) == [intermediate_table, downstream_table]
    lake.write(intermediate_table, df)
    assert lake.outdated(
        [UNPARTITIONED_TABLE, intermediate_table, downstream_table]
    ) == [downstream_table]


def test_tidy_run_drops_only_its_own_scratch_databases(spark, lake):
    lake.write(UNPARTITIONED_TABLE, spark.range(1))
    with tidy_run(spark):
        scratch_lake = Lakehouse.scratch(spark)
        scratch_lake.write(UNPARTITIONED_TABLE, spark.range(1))
    assert [
        spark.catalog.databaseExists(f"{lakehouse.prefix}silver")
        for lakehouse in (lake, scratch_lake)
    ] == [True, False]


def test_reopened_lakehouse_registers_catalog_comments_and_statistics(spark, lake):
    lake.write(MONTHLY_TABLE, make_monthly_df(spark, [("2026-01", 1), ("2026-02", 2)]))
    reopened_lake = Lakehouse(spark, lake.root, f"again_{lake.prefix}")
    reopened_lake.attach()
    reopened_lake.analyze([MONTHLY_TABLE])
    metadata_df = spark.sql(
        f"DESCRIBE EXTENDED {reopened_lake.catalog_name(MONTHLY_TABLE)}"
    )
    metadata = collect_by_key(metadata_df, "col_name", "data_type", "comment")
    assert metadata["Comment"][0] == MONTHLY_TABLE.comment
    assert metadata["Statistics"][0].endswith("2 rows")
    assert "customer" in metadata["customer_id"][1]


@pytest.mark.parametrize("codes", [["a", "a"], ["a", None]])
def test_write_rejects_duplicate_or_null_dimension_keys(spark, lake, codes):
    dimension_table = Table("silver", "dimension", unique="code")
    with pytest.raises(DuplicateKeyError):
        lake.write(
            dimension_table, make_df(spark, "code STRING", [(code,) for code in codes])
        )
    assert not lake.exists(dimension_table)


def test_write_does_not_drop_conflicting_managed_table(spark, lake):
    lake.create_layers()
    spark.range(4).write.saveAsTable(lake.catalog_name(UNPARTITIONED_TABLE))
    with pytest.raises(CatalogConflictError):
        lake.write(UNPARTITIONED_TABLE, spark.range(1))
    assert spark.table(lake.catalog_name(UNPARTITIONED_TABLE)).count() == 4


def test_require_reports_all_raw_inputs_without_data_files(spark, tmp_path):
    write_raw_file(tmp_path / "holdings.parquet" / "part-0.parquet", "holdings", [])
    (tmp_path / "crm_offers.parquet").mkdir()
    (tmp_path / "crm_offers.parquet" / "_SUCCESS").touch()
    with pytest.raises(MissingInputError, match="crm_offers.*bank_catalog") as exc_info:
        RawData(spark, str(tmp_path)).require(
            ["holdings", "crm_offers", "bank_catalog"]
        )
    assert "holdings" not in str(exc_info.value)


def test_tidy_run_removes_only_its_own_scratch_directories(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with tidy_run(spark):
        files = list(
            map(local_path, materialize(spark.range(3), "inside").inputFiles())
        )
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert existing_df.count() == 3


def test_publish_maps_types_reconciles_counts_and_respects_options(spark, lake):
    target_lake = Lakehouse.scratch(spark)
    with pytest.raises(MissingInputError, match="no table to publish"):
        publish(lake, target_lake)

    lake.write(
        UNPARTITIONED_TABLE,
        make_df(
            spark,
            "tiny TINYINT, items ARRAY<INT>, text STRING",
            [(1, [2], ""), (None, None, " ")],
        ),
    )
    lake.write(MONTHLY_TABLE, make_monthly_df(spark, [("2026-01", 1)]))
    assert publish(lake, target_lake, ["silver"]).collect() == [("plain", 2, 2, 2, 1)]
    assert target_lake[UNPARTITIONED_TABLE].dtypes == [
        ("tiny", "smallint"),
        ("items", "string"),
        ("text", "string"),
    ]
    assert not target_lake.exists(MONTHLY_TABLE) and not list(
        local_path(target_lake.root).rglob("*.csv")
    )

    with pytest.raises(PublishError, match="silver.plain"):
        publish(lake, target_lake)
    publish(lake, target_lake, overwrite=True, keep_csv=True)
    assert {
        file.parent.name for file in local_path(target_lake.root).rglob("*.csv")
    } == {"silver.plain", "gold.monthly"}


def test_publish_reads_each_source_row_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row_id: int) -> tuple[int]:
        read_count.add(1)
        return (row_id,)

    source_df = spark.createDataFrame(
        spark.sparkContext.range(10, numSlices=2).map(count_read), "id BIGINT"
    )
    assert publish_dataframes({UNPARTITIONED_TABLE: source_df}, lake).collect() == [
        ("plain", 10, 10, 0, 0)
    ]
    assert read_count.value == 10


def test_publish_reports_counts_for_null_rows_duplicates_and_empty_tables(spark, lake):
    source_df = make_monthly_df(spark, [(None, None), ("", 1), ("", 1)])
    dfs_by_name = {
        "odd": source_df,
        "empty": make_monthly_df(spark, []),
        "ruled_out": source_df.filter("false"),
        "unmatched": source_df.distinct().join(
            spark.range(5, 9).toDF("customer_id").filter("rand() > 2"), "customer_id"
        ),
    }
    report_df = publish_dataframes(
        {Table("silver", name): df for name, df in dfs_by_name.items()}, lake
    )
    assert report_df.collect() == [
        ("odd", 3, 3, 2, 2),
        *((name, 0, 0, 0, 0) for name in list(dfs_by_name)[1:]),
    ]


def test_backfill_is_idempotent_and_preserves_row_count(spark, lake):
    source_schema = "customer_id BIGINT, overdue DECIMAL(28, 2)"
    lake.write(MONTHLY_TABLE, make_monthly_df(spark, [("a", 1), ("b", 2), ("b", 3)]))
    lake.write(
        UNPARTITIONED_TABLE, make_df(spark, source_schema, [(1, 5), (2, None), (9, 7)])
    )
    for _ in range(2):
        assert backfill_amount(
            lake, MONTHLY_TABLE, "overdue", UNPARTITIONED_TABLE, "customer_id"
        ) == (3, 3, 5)
        assert sorted(lake[MONTHLY_TABLE].collect()) == [
            ("a", 1, 5),
            ("b", 2, 0),
            ("b", 3, 0),
        ]

    lake.write(UNPARTITIONED_TABLE, make_df(spark, source_schema, [(1, 5), (1, 6)]))
    with pytest.raises(MigrationError):
        backfill_amount(
            lake, MONTHLY_TABLE, "overdue", UNPARTITIONED_TABLE, "customer_id"
        )
    assert lake[MONTHLY_TABLE].count() == 3


def test_publish_gzips_staging_files_and_preserves_all_values(spark, lake):
    target_lake = Lakehouse.scratch(spark)
    source_df = lake.write(
        UNPARTITIONED_TABLE,
        make_df(spark, "no INT, text STRING", list(enumerate(EDGE_CASE_TEXTS))),
    )
    with patch.object(ScratchDirectory, "discard"):
        publish(lake, target_lake)
    assert {
        file.suffix for file in (local_path(target_lake.root) / "_csv").rglob("part-*")
    } == {".gz"}
    assert_same_rows(target_lake[UNPARTITIONED_TABLE], source_df)
