"""Run registered jobs concurrently, since on small data they mostly wait for Spark."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from ordermill.plans.catalogue import all_jobs


def run_jobs(
    spark: SparkSession, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Run each job in its own session to isolate temp views; return completed futures by name."""

    def run_job(job_name: str, session: SparkSession) -> pa.Table:
        return all_jobs()[job_name](session, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_job, name, spark.newSession()) for name in job_names
        }
