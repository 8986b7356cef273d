"""Writing results to shared storage: report exports and derived-table snapshots.

A report part or a period's snapshot has a partition folder of its own, so
rewriting it replaces only that, and a rerun after a failure leaves the same
stored tables.  Row counts in the returned manifests are read
back from what was written.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import cohorts as C
from caseflow.plans.periods import Periods
from caseflow.plans.reports import Report
from caseflow.session import materialize
from caseflow.sources.tables import Sources

MANIFEST_SCHEMA = T.StructType([
    T.StructField("section", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("kind", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("period", T.StringType(), True),
    T.StructField("rows", T.LongType(), False),
])


def _partition(column: str, value: str | None) -> str:
    """Folder of a partition value, as Spark reads it back; every value has its own."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else quote(value, safe=' ,')}"


def _replace(df: DataFrame, path: str) -> int:
    """Write ``df`` as all there is at ``path``, also if it has no rows; the rows read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def write_listings(report: Report, base_path: str) -> list[tuple[str | None, str, str, int]]:
    """Write each listing of a report to its own folder: (section, title, kind, rows).

    One that fails while it runs is noted in the report's failures and the others
    are still written.
    """
    written = []
    for (section, title), listing in report.listings.items():
        path = f"{base_path}/listings/{_partition('section', section)}/{_partition('title', title)}"
        try:
            written.append((section, title, "listing", _replace(listing, path)))
        except (PySparkException, Py4JJavaError) as err:
            report.failures[section, title] = f"{type(err).__name__}: {err}"
    return written


def export_report(spark: SparkSession, report: Report, base_path: str) -> DataFrame:
    """Write a report: its long table partitioned by section and title under
    ``<base>/metrics``, each listing in its own folder under ``<base>/listings``.

    Each part replaces its own folder and no other, also when it has become
    empty.  All metrics are computed in one job before they are parted.  Returns the
    manifest: one row per written part with the rows read back.
    """
    table = report.table
    if table is not None and not report.stored:
        table = materialize(table, "report")
    base = base_path.rstrip("/")
    rows = []
    for e in report.entries:
        if table is not None and e.spec.kind == "metric" and (e.section, e.title) not in report.failures:
            part = table.where(F.col("section").eqNullSafe(F.lit(e.section)) & (F.col("title") == e.title))
            rows.append((e.section, e.title, "metric", _replace(
                part.drop("section", "title"),
                f"{base}/metrics/{_partition('section', e.section)}/{_partition('title', e.title)}")))
    return spark.createDataFrame(rows + write_listings(report, base), MANIFEST_SCHEMA)


PERIOD_FREE_TABLES = {
    "episode_spine": C.episode_spine,
    "funding_spans": C.funding_spans,
    "service_staffing": C.service_staffing,
    "stint_counts": C.stint_counts,
    "stint_spans": C.stint_spans,
    "case_ledger": C.case_ledger,
}


def snapshot_derived_tables(src: Sources, periods: Periods, base_path: str,
                            tables: Iterable[str] | None = None) -> DataFrame:
    """Store the derived tables so later reports read them instead of rebuilding.

    Period-free tables are written once; the period and program cohorts are
    written partitioned by period label, replacing only the periods given.
    Returns ``(table_name, period, rows)`` read back from storage.
    """
    spark = src.spark
    base = base_path.rstrip("/")
    chosen = set(tables) if tables is not None else None
    rows = []
    for name, build in PERIOD_FREE_TABLES.items():
        if chosen is not None and name not in chosen:
            continue
        build(src).write.mode("overwrite").parquet(f"{base}/{name}")
        rows.append((name, None, spark.read.parquet(f"{base}/{name}").count()))
    cohort = materialize(C.period_cohort(src, periods), "period-cohort")
    for name, df in {"period_cohort": cohort, "program_cohort": C.program_cohort(cohort)}.items():
        if chosen is None or name in chosen:
            rows += [(name, label, _replace(df.where(F.col("period") == label).drop("period"),
                                            f"{base}/{name}/{_partition('period', label)}"))
                     for label in periods.labels]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
