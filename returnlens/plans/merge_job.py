"""Upserting the return feed into a versioned returns store.

A version of the table is a list of folders and the months that it takes from each.
A merge writes only the months that it changes, into a folder of its own
(``v=<n>``, partitioned by year and month); the next version takes all other months
from the folders that held them before. It counts as current only once it is
recorded in ``_commits/v=<n>``, after its data is fully written. A store can
also adopt an existing table by reference, so starting a store over a large table
does not copy it. A run stopped before the commit leaves the current version untouched;
running it again rewrites the uncommitted folder, so no record is lost or applied
twice. The merge itself is idempotent: the same feed applied again gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators.feed import latest_state, merge_feed, split_feed
from returnlens.plans.joins import split_by_keys
from returnlens.plans.workspace import materialise, run_folder
from returnlens.sources.store import read_stored_returns, write_returns_in_place, write_returns_partitioned

# A folder and the months (yyyy-MM) that a version takes from it.
Part = tuple[str, list[str | None]]


def _commits(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/_commits"


def version_path(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/v={version}"


def _latest_commit(spark: SparkSession, store_dir: str) -> tuple[int, list[Part]]:
    """(newest committed version, its parts), or (-1, []) for an empty store."""
    try:
        commits = spark.read.schema("version long, parts array<struct<path: string, months: array<string>>>").json(_commits(store_dir))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return -1, []
        raise
    latest = commits.orderBy(F.desc("version")).first()
    return (-1, []) if latest is None else (int(latest["version"]), [(part.path, part.months) for part in latest["parts"]])


def current_version(spark: SparkSession, store_dir: str) -> int:
    """The newest committed version, or -1 for an empty store."""
    return _latest_commit(spark, store_dir)[0]


def _commit(spark: SparkSession, store_dir: str, version: int, parts: list[Part]) -> None:
    marker = spark.createDataFrame([(version, parts)], "version long, parts array<struct<path: string, months: array<string>>>")
    marker.coalesce(1).write.mode("overwrite").json(f"{_commits(store_dir)}/v={version}")


def _in_months(months: list[str | None]) -> Column:
    named = F.col("month").isin([month for month in months if month is not None])
    return named | F.col("month").isNull() if None in months else named


def _months(rows: DataFrame) -> list[str | None]:
    return [row[0] for row in rows.select("month").distinct().collect()]


def write_version(spark: SparkSession, store_dir: str, returns: DataFrame) -> int:
    """Write ``returns`` as the next version of the store and commit it; returns the version."""
    version = current_version(spark, store_dir) + 1
    path = version_path(store_dir, version)
    write_returns_partitioned(returns, path)
    _commit(spark, store_dir, version, [(path, _months(read_stored_returns(spark, path)))])
    return version


def adopt_table(spark: SparkSession, store_dir: str, path: str) -> int:
    """Commit the returns table stored at ``path`` as the next version, without copying it.

    The table must keep its contents while the store refers to it; merges
    never write to an adopted path, they write new versions in the store.
    """
    version = current_version(spark, store_dir) + 1
    _commit(spark, store_dir, version, [(path, _months(read_stored_returns(spark, path)))])
    return version


def read_current(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current committed returns table of the store."""
    version, parts = _latest_commit(spark, store_dir)
    if version < 0:
        raise FileNotFoundError(f"no committed version in {store_dir}")
    return reduce(DataFrame.unionByName, (read_stored_returns(spark, path).where(_in_months(months)) for path, months in parts))


def apply_feed(spark: SparkSession, store_dir: str, feed: DataFrame, products: DataFrame, customers: DataFrame) -> int:
    """Merge ``feed`` into the store's current table as a new committed version.

    Only months that hold an old or a new record of one of the feed's returns are written,
    and stored rows that the feed doesn't replace are written by the tasks that read them.
    """
    current = read_current(spark, store_dir)
    version, parts = _latest_commit(spark, store_dir)
    states = materialise(latest_state(feed), run_folder(spark, "feed-states"))
    candidates, _ = split_by_keys(current.select("return_id", "month"), "return_id", states.select("return_id"))
    replaced = candidates.join(states.select("return_id"), "return_id", "left_semi").select("month")
    touched = _months(replaced.union(states.select(F.date_format("return_date", "yyyy-MM"))))
    path = version_path(store_dir, version + 1)
    write_returns_in_place(merge_feed(current.where(_in_months(touched)), states, products, customers, reduced=True), path)
    kept = [(old, [month for month in months if month not in touched]) for old, months in parts]
    _commit(spark, store_dir, version + 1, [part for part in kept if part[1]] + [(path, touched)])
    return version + 1


def ingest_feed(
    spark: SparkSession,
    store_dir: str,
    quarantine_dir: str,
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> int:
    """Validate the feed, write failing records with all their columns and broken
    rules to the quarantine table, and merge only the clean records into the store."""
    clean, held = split_feed(feed, products, customers)
    held.write.mode("overwrite").parquet(quarantine_dir)
    return apply_feed(spark, store_dir, clean, products, customers)
