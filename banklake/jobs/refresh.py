"""Orchestrate the domain jobs that load a directory of raw files into a lakehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE
from banklake.functions.rules import literal
from banklake.jobs import (
    accounts,
    cards,
    churn,
    collections,
    contracts,
    credit,
    crm,
    customers,
    digital,
    executive,
    transfers,
)
from banklake.jobs.base import Job, get_raw_inputs, run_concurrently, write_tables
from banklake.operators.columns import project, union_by_name
from banklake.plans.origin import Origin
from banklake.session import concurrently
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

logger = logging.getLogger(__name__)

# In dependency order: a job reads only raw files and the outputs of earlier stages.
STAGES = (
    (customers.JOB,),
    (accounts.JOB, cards.JOB, credit.JOB),
    (contracts.JOB, transfers.JOB),
    (crm.JOB, digital.JOB, collections.JOB),
    (churn.JOB,),
    (executive.JOB,),
)
JOBS = {job.name: job for stage in STAGES for job in stage}
TABLE_BUILDERS = {
    table: builder for job in JOBS.values() for table, builder in job.recipes.items()
}


def _start_or_resume(
    lake: Lakehouse, jobs: Sequence[Job], input_signature: str
) -> tuple[Mapping[str, str], list[Job]]:
    """Return the metadata and pending jobs of an interrupted run with the same inputs, or else of a new run.

    Each job's quality table metadata records the ID and input signature of the run in which it last completed.
    """
    last_run = lake.notes(jobs[0].quality)
    pending_jobs = [job for job in jobs if lake.notes(job.quality) != last_run]
    if last_run.get("inputs") == input_signature and pending_jobs:
        logger.info("resuming at %s", pending_jobs[0].name)
        return last_run, pending_jobs
    return {"run": uuid.uuid4().hex, "inputs": input_signature}, list(jobs)


def refresh(
    raw: RawData,
    lake: Lakehouse,
    reporting_date: date = REPORTING_DATE,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Run all jobs, or ``only`` the named ones, in dependency order and return their quality tables.

    Nothing is written unless every raw input exists, and no further jobs start after a failure.
    An interrupted run resumes with its pending jobs, provided that the raw files and the reporting
    date are unchanged. After a complete run, the next one is a full rebuild. Earlier incremental
    loads are preserved only if their files have been added to the raw directory.
    """
    unknown_jobs = sorted(set(only or ()) - set(JOBS))
    if unknown_jobs:
        raise ValueError(
            f"unknown jobs {', '.join(unknown_jobs)}; choose from {', '.join(JOBS)}"
        )
    jobs = [job for name, job in JOBS.items() if not only or name in only]
    raw_inputs = get_raw_inputs(jobs)
    raw.require(raw_inputs)

    input_signature = (
        f"{reporting_date} {[job.name for job in jobs]} {raw.signature(raw_inputs)}"
    )
    run_metadata, pending_jobs = _start_or_resume(lake, jobs, input_signature)
    if pending_jobs != jobs:
        lake.register_bronze(raw, raw_inputs)
        lake.attach()
    for stage in STAGES:
        jobs_to_run = [job for job in stage if job in pending_jobs]
        if jobs_to_run:
            logger.info("running %s", ", ".join(job.name for job in jobs_to_run))
            run_concurrently(jobs_to_run, raw, lake, reporting_date, run_metadata)
    return read_quality_tables(lake, jobs)


def read_quality_tables(
    lake: Lakehouse, jobs: Sequence[Job] = tuple(JOBS.values())
) -> DataFrame:
    """Return the union of the jobs' stored quality tables."""
    return union_by_name(
        project(lake[job.quality], f"{literal(job.name)} AS job", "check_name", "qty")
        for job in jobs
    )


def refresh_stale_tables(origin: Origin, lake: Lakehouse) -> list[Table]:
    """Rebuild and return only the tables that are missing or older than their sources.

    Staleness is determined from stored versions alone, so an interrupted refresh can simply be rerun.
    """
    jobs = list(JOBS.values())
    stale_tables = lake.outdated([*TABLE_BUILDERS, *(job.quality for job in jobs)])
    if stale_tables:
        origin.raw.require(get_raw_inputs(jobs))
        lake.create_layers()
        lake.register_bronze(origin.raw, get_raw_inputs(jobs))
        write_tables(
            {
                table: builder
                for table, builder in TABLE_BUILDERS.items()
                if table in stale_tables
            },
            origin,
            lake,
        )
        jobs_to_check = [job for job in jobs if job.quality in stale_tables]
        concurrently(
            lake.spark,
            lambda job: job.write_quality(origin.raw, lake, lake.notes(job.quality)),
            jobs_to_check,
        )
    return stale_tables
