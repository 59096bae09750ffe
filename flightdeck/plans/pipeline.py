"""Run every report from one typed copy of the flights and write each as a table.

The typed flights are written once as Parquet and read back, so every report
scans a columnar, already-parsed table (with column pruning and predicate
pushdown) instead of re-parsing the raw records, and a lost executor never
forces re-parsing from the raw input.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans import reports
from flightdeck.sources.delimited import read_locale_csv, write_locale_csv
from flightdeck.sources.tables import write_typed_flights

#: Written last: a run with a complete manifest is finished.
DONE = "manifest"

REPORTS = (
    "service_level_worst",
    "service_level_best",
    "delay_reasons",
    "reasons_in_year",
    "cancellations_by_month",
    "flights_by_month",
    "destination_points",
    "destination_density",
    "destination_terms",
    "monthly_flight_series",
)


def new_run_dir(base_dir: str) -> str:
    """A fresh folder for one run under ``base_dir``; later runs have later names."""
    return os.path.join(base_dir, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def newest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest finished run at a location; it stands in for all earlier ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, "run-*", DONE, "_SUCCESS"))
    finished = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not finished:
        raise FileNotFoundError(f"no finished run at {out_dir}")
    return max(f.getPath().getParent().getParent().toString() for f in finished)


def _in_parallel(writes: list[Callable[[], None]], jobs: int) -> None:
    # The writes are independent Spark jobs; submitting them from a few threads
    # lets the scheduler overlap them instead of leaving executors idle between
    # small stages.
    with ThreadPoolExecutor(max_workers=jobs) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def run_all(raw: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Type the flights once, write every report and both CSV exports, return the manifest.

    Each run writes to a folder of its own under ``out_dir`` and replaces the
    earlier ones there by being the newest finished (:func:`newest_run`);
    nothing is removed.  A run holds ``reports/<name>``, ``csv/<name>`` and the
    ``manifest``, one ``(report, row_count)`` row per report.  Both rankings
    come from one written airline table, and the monthly series and the CSV
    files from written reports, so the flights are scanned once per report.
    """
    spark, run = raw.sparkSession, new_run_dir(out_dir)
    flights = write_typed_flights(raw, os.path.join(run, "flights"))

    def report(name: str) -> str:
        return os.path.join(run, "reports", name)

    airlines = os.path.join(run, "carrier_punctuality")
    from_flights = {
        airlines: reports.carrier_punctuality(flights),
        report("delay_reasons"): reports.delay_reasons(flights),
        report("reasons_in_year"): reports.reasons_in_year(flights),
        report("cancellations_by_month"): reports.cancellations_by_month(flights),
        report("flights_by_month"): reports.flights_by_month(flights),
        report("destination_points"): reports.destination_points(flights),
        report("destination_density"): reports.destination_density(flights),
        report("destination_terms"): reports.destination_terms(flights),
    }
    _in_parallel([partial(df.write.parquet, path) for path, df in from_flights.items()], parallel_jobs)

    ranked = {
        "service_level_worst": reports.rank_service_levels(spark.read.parquet(airlines), worst=True),
        "service_level_best": reports.rank_service_levels(spark.read.parquet(airlines), worst=False),
    }
    series = reports.monthly_series(spark.read.parquet(report("flights_by_month")))
    writes = [partial(df.write.parquet, report(name)) for name, df in (ranked | {"monthly_flight_series": series}).items()]
    writes += [partial(write_locale_csv, df, os.path.join(run, "csv", name), single_file=True) for name, df in ranked.items()]
    _in_parallel(writes, parallel_jobs)

    counts = [
        spark.read.parquet(report(name)).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        for name in REPORTS
    ]
    reduce(DataFrame.unionByName, counts).write.parquet(os.path.join(run, DONE))
    return spark.read.parquet(os.path.join(run, DONE))


def export_service_level_csv(flights: DataFrame, out_dir: str, worst: bool = True) -> DataFrame:
    """Write a service-level report as semicolon CSV with decimal commas, and read it back.

    As in :func:`run_all`, the newest export at ``out_dir`` replaces earlier ones.
    """
    path = os.path.join(new_run_dir(out_dir), "service_level_worst" if worst else "service_level_best")
    write_locale_csv(reports.service_level(flights, worst=worst), path, single_file=True)
    return read_locale_csv(flights.sparkSession, path)


def ad_hoc_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run any SQL over the registered views and return its result as a DataFrame.

    ``args`` binds named parameters (``:name`` in the text), so user values
    never need to be pasted into the SQL.
    """
    return spark.sql(query, args=args) if args else spark.sql(query)
