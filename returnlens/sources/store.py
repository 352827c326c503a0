"""The stored tables, laid out for the filters the reports use.

The fact table is partitioned by year and month, so a date filter reads only
its partitions; where the whole table is stored anew, rows inside each file are sorted
by return_date and category, so Parquet row-group statistics skip most groups for finer filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.schema import RETURNS_COLUMNS, SCHEMAS

# Rows per written file (about 150-250 MB of Parquet for this table).
DEFAULT_ROWS_PER_FILE = 4_000_000
# Months that a task writes side by side; it sorts the rows of further ones.
MAX_OPEN_MONTHS = 240
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_returns_partitioned(returns: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Replace the stored fact table at ``path``, partitioned by year and month.

    Rows are gathered by month with a rebalance, which splits large months and
    joins small ones by their measured size, so the input is computed once and
    no task writes a whole month however large it is.
    """
    (
        returns.select(*RETURNS_COLUMNS).hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", "return_date", "category")
        .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_returns_in_place(returns: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Replace the stored fact table at ``path``, partitioned by year and month, without moving or sorting rows.

    Each task keeps a file open for every month it meets, so nothing is shuffled or
    spilled. In return a month has up to one file per task, with rows in the order
    they came. For tables of which most rows stay as they are.
    """
    conf = returns.sparkSession.conf
    before = conf.get(_OPEN_FILES, None)
    conf.set(_OPEN_FILES, MAX_OPEN_MONTHS)
    try:
        (
            returns.select(*RETURNS_COLUMNS)
            .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
            .options(**{f"parquet.enable.dictionary#{name}": "false" for name in ("return_id", "order_id", "customer_id")})
            .partitionBy("year", "month")
            .parquet(path)
        )
    finally:
        conf.unset(_OPEN_FILES) if before is None else conf.set(_OPEN_FILES, before)


def read_stored_returns(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table with its declared column order and types."""
    return spark.read.schema(SCHEMAS["product_returns"]).parquet(path).select(*RETURNS_COLUMNS)


def write_tables(
    tables: dict[str, DataFrame], out_dir: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> dict[str, str]:
    """Replace the stored fact and dimension tables under ``out_dir``; returns their folders."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    for name, df in tables.items():
        if name == "product_returns":
            write_returns_partitioned(df, paths[name], rows_per_file)
        else:
            df.write.mode("overwrite").parquet(paths[name])
    return paths


def read_stored_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name == "product_returns":
        return read_stored_returns(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


# The stored fact table read back holds exactly the rows written.
STORED_RETURNS_SQL = "SELECT * FROM product_returns"
