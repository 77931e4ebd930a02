"""Shared logic for domain jobs: input validation, the customer view, table statistics and data quality counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.customer_view import join_feature_blocks
from banklake.errors import MissingInputError
from banklake.functions.dates import REPORTING_DATE
from banklake.operators.columns import with_columns, union_by_name
from banklake.plans.origin import Origin
from banklake.plans.tables import BASE_VIEW, CUSTOMER_VIEW, CUSTOMER_DOMAIN_TABLES
from banklake.session import concurrently
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import RawData


@dataclass(frozen=True)
class BuildContext:
    """Inputs available to the builder of ``target``: raw data, the reporting date and its declared source tables."""

    raw: RawData
    reporting_date: date
    lake: Lakehouse
    target: Table

    def __getitem__(self, source: Table) -> DataFrame:
        if source not in self.target.sources:
            raise KeyError(f"{source} is not declared as a source of {self.target}")
        return self.lake[source]

    def known(self, source: Table) -> DataFrame:
        """Read a silver table, excluding orphan rows with no matching customer."""
        return self[source].filter("NOT customer_orphan")


TableBuilders = Mapping[Table, Callable[[BuildContext], DataFrame]]


@dataclass(frozen=True)
class Job:
    """A full refresh of one domain's tables.

    ``recipes`` maps each table to its builder, and ``count`` computes data quality counts once the tables
    are written. ``view_columns`` lists the columns that upstream jobs must have added to the customer view.
    """

    name: str
    recipes: TableBuilders
    count: Callable[[RawData, Lakehouse], Iterable[DataFrame]]
    raw_inputs: tuple[str, ...] = ()
    view_columns: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(self.recipes)

    @property
    def blocks(self) -> tuple[Table, ...]:
        """The output tables joined into the customer view as feature blocks."""
        return tuple(table for table in self.tables if table in CUSTOMER_DOMAIN_TABLES)

    @property
    def upstream(self) -> tuple[Table, ...]:
        """The tables from other jobs that this job depends on."""
        dependencies = [
            source for table in self.quality.sources for source in table.sources
        ] + [BASE_VIEW] * bool(self.blocks)
        return tuple(
            dict.fromkeys(
                source for source in dependencies if source not in self.recipes
            )
        )

    @property
    def quality(self) -> Table:
        """The job's data quality table. It is written last, so it also serves as a completion marker."""
        output_tables = (table for table in self.tables if table != CUSTOMER_VIEW)
        return Table(
            "meta", f"quality_{self.name}", f"Quality counts of {self.name}"
        ).made_from(*output_tables)

    def is_built(self, lake: Lakehouse) -> bool:
        """Return whether the job completed and its output and upstream tables are unchanged since."""
        return not lake.outdated([self.quality])

    def require_inputs(self, raw: RawData, lake: Lakehouse) -> None:
        """Raise ``MissingInputError`` listing any missing raw files, upstream tables or view columns."""
        raw.require(self.raw_inputs)
        lake.require(self.upstream)
        missing = [
            column
            for column in self.view_columns
            if column not in lake[CUSTOMER_VIEW].columns
        ]
        if missing:
            raise MissingInputError(
                f"{self.name} needs earlier jobs to add {', '.join(missing)} to {CUSTOMER_VIEW}"
            )

    def write_quality(
        self, raw: RawData, lake: Lakehouse, metadata: Mapping[str, object] | None
    ) -> None:
        lake.write(
            self.quality,
            union_by_name(self.count(raw, lake)).coalesce(1),
            notes=metadata,
        )

    def run(
        self, raw: RawData, lake: Lakehouse, reporting_date: date = REPORTING_DATE
    ) -> DataFrame:
        """Run only this job, writing its tables to the lakehouse, and return its data quality table."""
        run_concurrently([self], raw, lake, reporting_date)
        return lake[self.quality]


def write_tables(builders: TableBuilders, origin: Origin, lake: Lakehouse) -> None:
    """Overwrite the tables in dependency order, writing independent tables concurrently."""

    def write_table(table: Table) -> None:
        lake.write(
            table,
            builders[table](BuildContext(*origin, lake, table)),
            notes=origin.notes(),
        )

    pending = list(builders)
    while pending:
        pending_names = set(map(str, pending))
        ready = [
            table
            for table in pending
            if pending_names.isdisjoint(map(str, table.sources))
        ]
        concurrently(lake.spark, write_table, ready)
        pending = [table for table in pending if table not in ready]
    lake.analyze(builders)


def assemble_view(given: BuildContext) -> DataFrame:
    """Join all existing feature blocks to the base view. The result is stale while any of them is stale."""
    return join_feature_blocks(
        given[BASE_VIEW],
        *(given[block] for block in CUSTOMER_DOMAIN_TABLES if given.lake.exists(block)),
    )


def run_concurrently(
    jobs: Sequence[Job],
    raw: RawData,
    lake: Lakehouse,
    reporting_date: date,
    metadata: Mapping[str, str] | None = None,
) -> None:
    """Run jobs concurrently. They must not read each other's tables.

    The wide customer view is rebuilt once for all jobs. If a job fails, the successful jobs are
    still finalised, with ``metadata`` attached to their quality tables, before the error propagates.
    """
    for job in jobs:
        job.require_inputs(raw, lake)
    lake.create_layers()
    lake.register_bronze(raw, get_raw_inputs(jobs))
    origin = Origin(raw, reporting_date)
    successful_jobs = []

    def build_job_tables(job: Job) -> None:
        write_tables(job.recipes, origin, lake)
        successful_jobs.append(job)

    try:
        concurrently(lake.spark, build_job_tables, jobs)
    finally:
        if any(job.blocks for job in successful_jobs):
            write_tables({CUSTOMER_VIEW: assemble_view}, origin, lake)
        concurrently(
            lake.spark,
            lambda job: job.write_quality(raw, lake, metadata),
            successful_jobs,
        )


def get_raw_inputs(jobs: Iterable[Job]) -> list[str]:
    """Return the sorted, distinct names of the raw tables that the jobs read."""
    return sorted({name for job in jobs for name in job.raw_inputs})


def with_processing_timestamp(df: DataFrame) -> DataFrame:
    """Add a ``processed_at`` column with the current local timestamp."""
    return with_columns(df, processed_at="localtimestamp()")
