"""Streaming jobs over the return feed.

The feed is read as a file stream. Each job writes additive partial results
per micro-batch with ``foreachBatch`` into ``<work_dir>/partials/batch=<id>``,
overwriting that batch's folder, so a batch replayed after a failure replaces
its own output instead of adding to it; the query's checkpoint (offsets and
operator state) lets a stopped job resume where it left off. The final result
is the sum of all partials, finished into the report columns.

Current return state: a streaming aggregation keyed by return_id keeps, in
Spark's state store, the maximum of a struct of
:func:`returnlens.operators.feed.state_fields`, i.e. the return's most current record. Each micro-batch emits the new states of the returns it
touched (update mode); older, repeated or superseded records leave a state
unchanged. The final step keeps the most current written state per return and
aggregates, so the result does not depend on arrival order or batch size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.dates import due_date, utc_date
from returnlens.functions.rounding import ratio, ratio_sql
from returnlens.operators.feed import FEED_LATEST_STATE_SQL, LATE_AFTER_DAYS, state_fields
from returnlens.schema import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The return feed as a streaming DataFrame over the Parquet files arriving in ``path``.

    ``path`` is a folder or a glob that matches folders or files;
    ``files_per_trigger`` bounds the files read per micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def current_state_updates(feed_stream: DataFrame) -> DataFrame:
    """Per micro-batch, the current state of every return the batch touched."""
    state = F.max(F.struct(*state_fields())).alias("_state")
    return feed_stream.groupBy("return_id").agg(state).select("return_id", "_state.*").drop("resolved")


# Micro-batches whose outputs are merged into the state table at a time.
MERGED_BATCHES = 10


def _states(spark: SparkSession, work_dir: str, schema: str, upto: int | None = None) -> tuple[int, DataFrame, DataFrame]:
    """(last merged batch, the state table up to it, later batch outputs), for the time right before batch ``upto`` is merged."""
    merges = _partials_with_batch(spark, f"{work_dir}/merges", "batch int, rows long")
    later = _partials_with_batch(spark, f"{work_dir}/partials", f"{schema}, batch int")
    if upto is not None:
        merges, later = merges.where(F.col("batch") < upto), later.where(F.col("batch") <= upto)
    merged = merges.agg(F.max("batch")).first()[0]
    if merged is None:
        return -1, spark.createDataFrame([], schema), later
    return merged, spark.read.parquet(f"{work_dir}/states/upto={merged}"), later.where(F.col("batch") > merged)


def merge_states(spark: SparkSession, work_dir: str, schema: str, combine, upto: int | None = None) -> DataFrame:
    """The state table with one row per return, after merging the outputs of all batches (or those up to ``upto``) into it.

    Each merge writes a table of its own, which counts once it is complete.
    """
    _, states, later = _states(spark, work_dir, schema, upto)
    last = later.agg(F.max("batch")).first()[0]
    if last is None:
        return states
    path = f"{work_dir}/states/upto={last}"
    combine(states.unionByName(later.drop("batch"))).write.mode("overwrite").parquet(path)
    merged = spark.read.parquet(path)
    spark.createDataFrame([(merged.count(),)], "rows long").write.mode("overwrite").parquet(f"{work_dir}/merges/batch={last}")
    return merged


_CURRENT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)


def _current_states(spark: SparkSession, work_dir: str) -> DataFrame:
    """The most current state of every return."""
    return merge_states(spark, work_dir, _CURRENT_SCHEMA, current_state_updates)


def _state_writer(work_dir: str, schema: str, combine, to_partial=lambda batch: batch, then=None):
    """A ``foreachBatch`` function that writes a batch's states and merges them into the table every few batches."""
    write_partial = _batch_writer(work_dir, to_partial)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partial(batch, batch_id)
        if then:
            then(batch.sparkSession, batch_id)
        if batch_id % MERGED_BATCHES == MERGED_BATCHES - 1:
            merge_states(batch.sparkSession, work_dir, schema, combine, batch_id)

    return write


def _batch_writer(folder: str, to_partial):
    """A ``foreachBatch`` function writing ``to_partial(batch)`` to its own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        to_partial(batch).write.mode("overwrite").parquet(f"{folder}/partials/batch={batch_id}")

    return write


def run_available(stream: DataFrame, work_dir: str, write, name: str, output_mode: str = "append") -> None:
    """Pass everything available in the stream's source to ``write``, batch by batch, then stop.

    Progress (offsets and operator state) is kept in ``<work_dir>/checkpoint``;
    running again with the same folder resumes after the last committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _partials(spark: SparkSession, work_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{work_dir}/partials").drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- live KPIs

def stream_kpis(
    spark: SparkSession, feed_dir: str, work_dir: str, files_per_trigger: int | None = None,
) -> None:
    """Run the current-state stream over the feed files in ``feed_dir`` until caught up."""
    updates = current_state_updates(read_feed_stream(spark, feed_dir, files_per_trigger))
    run_available(updates, work_dir, _state_writer(work_dir, _CURRENT_SCHEMA, current_state_updates), "feed_stream_kpis", "update")


def final_kpis(spark: SparkSession, work_dir: str) -> DataFrame:
    """Returns, open and closed returns, cost, CSAT and days over current states."""
    current = _current_states(spark, work_dir)
    return current.agg(
        *m.accumulators(), F.count_if(F.col("resolution_type").isNull()).alias("open_returns")
    ).select(
        m.rows().alias("returns"),
        "open_returns",
        (m.rows() - F.col("open_returns")).alias("closed_returns"),
        m.total_cost().alias("total_cost"),
        m.avg_csat().alias("avg_csat"),
        m.avg_days().alias("avg_resolution_days"),
    )


# ------------------------------------------------------- cost per category

def stream_category_cost(
    spark: SparkSession, feed_dir: str, work_dir: str, files_per_trigger: int | None = None,
) -> None:
    """Run the current-state stream that :func:`final_category_cost` sums up."""
    updates = current_state_updates(read_feed_stream(spark, feed_dir, files_per_trigger))
    run_available(updates, work_dir, _state_writer(work_dir, _CURRENT_SCHEMA, current_state_updates), "feed_category_cost_stream", "update")


def final_category_cost(spark: SparkSession, work_dir: str, catalog: DataFrame) -> DataFrame:
    """Current returns, closed returns and cost per catalog category (null: unknown product).

    States are summed per product before the catalog is joined, so a product with
    a large share of the feed is one row in the join.
    """
    per_product = _current_states(spark, work_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("returns"), F.count("resolution_type").alias("closed_returns"), F.sum(m.cents()).alias("_cents"))
    return (
        per_product.join(catalog.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.sum("returns").alias("returns"), F.sum("closed_returns").alias("closed_returns"), F.sum("_cents").alias("_cents"))
        .select("category", "returns", "closed_returns",
                (F.coalesce("_cents", F.lit(0)).cast("double") / 100).alias("total_cost"))
        .orderBy(F.asc_nulls_first("category"))
    )


# ------------------------------------------------------------ daily arrivals

def _arrival_partial(batch: DataFrame) -> DataFrame:
    late = F.datediff(utc_date("received_at"), due_date()) > LATE_AFTER_DAYS
    return batch.groupBy(utc_date("received_at").alias("arrival_date"), "return_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )


def stream_daily_arrivals(
    spark: SparkSession, feed_dir: str, work_dir: str, files_per_trigger: int | None = None,
) -> None:
    """Run the per-arrival-day count stream; no record is dropped for lateness."""
    stream = read_feed_stream(spark, feed_dir, files_per_trigger)
    run_available(stream, work_dir, _batch_writer(work_dir, _arrival_partial), "feed_daily_arrivals")


def final_daily_arrivals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Records, distinct returns and late records per UTC arrival day."""
    parts = _partials(spark, work_dir, "arrival_date date, return_id string, records long, late_records long")
    per_return = parts.groupBy("arrival_date", "return_id").agg(
        F.sum("records").alias("records"), F.sum("late_records").alias("late_records")
    )
    return (
        per_return.groupBy("arrival_date")
        .agg(
            F.sum("records").cast("long").alias("records"),
            F.count("return_id").alias("distinct_returns"),
            F.sum("late_records").cast("long").alias("late_records"),
        )
        .orderBy("arrival_date")
    )


# ----------------------------------------------------------- product spikes

SPIKE_MIN_RECORDS = 3
SPIKE_MIN_SHARE_PCT = 5


def _spike_partial(batch: DataFrame) -> DataFrame:
    day = utc_date("received_at")
    return batch.groupBy(day.alias("arrival_date"), "product_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("received_at").alias("last_received_at")
    ).withColumn("arrival_month", F.date_format("arrival_date", "yyyy-MM"))


def spikes_from(
    counts: DataFrame, min_records: int = SPIKE_MIN_RECORDS, min_share_pct: int = SPIKE_MIN_SHARE_PCT
) -> DataFrame:
    """Alert rows from (arrival_date, product_id, records) counts."""
    per_product = counts.groupBy("arrival_date", "product_id").agg(F.sum("records").cast("long").alias("records"))
    per_day = per_product.groupBy("arrival_date").agg(F.sum("records").cast("long").alias("day_records"))
    return (
        per_product.join(per_day, "arrival_date")
        .where((F.col("records") >= min_records) & (F.col("records") * 100 >= F.col("day_records") * min_share_pct))
        .select("arrival_date", "product_id", "records", "day_records",
                ratio(F.col("records") * 100, F.col("day_records"), 2).alias("share_pct"))
        .orderBy("arrival_date", "product_id")
    )


def _spike_writer(spark: SparkSession, work_dir: str, lateness_days: int):
    """foreachBatch: write this batch's counts, then re-emit alerts of completed days.

    A day is complete once arrivals have reached ``lateness_days`` past its
    end. After each batch, every arrival month holding a day that this batch
    touched or completed is recomputed from all counts of that month; the
    batch writes those months' alerts to ``alerts/batch=<id>`` and the list of
    recomputed months to ``recomputed/batch=<id>``. A month's current alerts
    are those of the latest batch that recomputed it, so re-running a batch,
    or a late record changing a completed day, replaces alerts instead of
    repeating or leaving stale ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{work_dir}/partials/batch={batch_id}"
        _spike_partial(batch).write.mode("overwrite").partitionBy("arrival_month").parquet(own)
        counts = spark.read.parquet(f"{work_dir}/partials")
        days = counts.where(F.col("batch") == batch_id).agg(
            F.max(utc_date("last_received_at")).alias("edge"), F.collect_set(F.trunc("arrival_date", "month")).alias("months")).first()
        if days["edge"] is None:
            return
        # One row per batch keeps the latest arrival day, so earlier counts need not be read for it.
        edges = _partials_with_batch(spark, f"{work_dir}/edges", "batch int, edge date")
        before = edges.where(F.col("batch") < batch_id).agg(F.max("edge")).first()[0]
        edge = max(days["edge"], before or days["edge"])
        spark.createDataFrame([(edge,)], "edge date").write.mode("overwrite").parquet(f"{work_dir}/edges/batch={batch_id}")
        months, late = {d.strftime("%Y-%m") for d in days["months"]}, dt.timedelta(days=lateness_days)
        day = (before or min(days["months"])) - late
        while day <= edge - late:
            months.add(day.strftime("%Y-%m"))
            day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        months.add((edge - late).strftime("%Y-%m"))
        complete = F.datediff(F.lit(edge), F.col("arrival_date")) > lateness_days
        alerts = spikes_from(counts.where((F.col("batch") <= batch_id) & F.col("arrival_month").isin(sorted(months)) & complete))
        alerts.withColumn("arrival_month", F.date_format("arrival_date", "yyyy-MM")).write.mode("overwrite").parquet(
            f"{work_dir}/alerts/batch={batch_id}"
        )
        spark.createDataFrame([(mo,) for mo in sorted(months)], "arrival_month string").write.mode("overwrite").parquet(
            f"{work_dir}/recomputed/batch={batch_id}"
        )

    return write


def stream_return_spikes(
    spark: SparkSession, feed_dir: str, work_dir: str, files_per_trigger: int | None = None, lateness_days: int = 1,
) -> None:
    """Run the product-spike alert stream over the feed until caught up."""
    query = (
        read_feed_stream(spark, feed_dir, files_per_trigger)
        .writeStream.queryName("feed_return_spikes")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_spike_writer(spark, work_dir, lateness_days))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def final_return_spikes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alerts over the whole feed read so far (every day, complete or not)."""
    parts = _partials(
        spark, work_dir, "arrival_date date, product_id string, records long, last_received_at timestamp"
    )
    return spikes_from(parts)


def emitted_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alerts emitted so far for completed days: per month, those of the latest
    batch that recomputed the month."""
    alerts = _partials_with_batch(
        spark, f"{work_dir}/alerts",
        "batch int, arrival_date date, product_id string, records long, day_records long, share_pct double, "
        "arrival_month string",
    )
    recomputed = _partials_with_batch(spark, f"{work_dir}/recomputed", "batch int, arrival_month string")
    latest = recomputed.groupBy("arrival_month").agg(F.max("batch").alias("batch"))
    return (
        alerts.join(latest, ["arrival_month", "batch"], "left_semi")
        .select("arrival_date", "product_id", "records", "day_records", "share_pct")
        .orderBy("arrival_date", "product_id")
    )


# -------------------------------------------------------------- escalations

ESCALATE_AFTER_HOURS = 72
_WAITING_SCHEMA = "return_id string, opened_at timestamp, resolved_at timestamp, last_received_at timestamp"


def _first_times(rows: DataFrame) -> DataFrame:
    """When each return was first reported open and first resolved."""
    return rows.groupBy("return_id").agg(
        F.min("opened_at").alias("opened_at"), F.min("resolved_at").alias("resolved_at"), F.max("last_received_at").alias("last_received_at"))


def _waiting_partial(batch: DataFrame) -> DataFrame:
    is_open = F.col("resolution_type").isNull()
    return _first_times(batch.select(
        "return_id", F.when(is_open, F.col("received_at")).alias("opened_at"), F.when(~is_open, F.col("received_at")).alias("resolved_at"),
        F.col("received_at").alias("last_received_at")))


def _shifted(time, hours: int):
    return F.timestamp_micros(F.unix_micros(time) + hours * 3_600_000_000)


def _overdue(waiting: DataFrame, now, hours: int) -> DataFrame:
    """Returns that were not resolved within ``hours`` of being reported open, if that time is over."""
    due = F.col("escalated_at")
    return waiting.withColumn("escalated_at", _shifted(F.col("opened_at"), hours)).where(
        (due < now) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > due))
    ).select("return_id", "opened_at", "escalated_at", "resolved_at")


def _escalation_writer(work_dir: str, hours: int):
    """Raise what became overdue with a batch: returns whose time ran out since the last one, and those that the batch holds."""

    def raise_overdue(spark: SparkSession, batch_id: int) -> None:
        _, states, later = _states(spark, work_dir, _WAITING_SCHEMA, batch_id)
        own = later.where(F.col("batch") == batch_id)
        clocks = _partials_with_batch(spark, f"{work_dir}/clocks", "now timestamp, batch int").where(F.col("batch") < batch_id)
        before, now = clocks.agg(F.max("now")).first()[0], own.agg(F.max("last_received_at")).first()[0]
        if now is None:
            return
        now = max(now, before or now)
        spark.createDataFrame([(now,)], "now timestamp").write.mode("overwrite").parquet(f"{work_dir}/clocks/batch={batch_id}")
        rows = states.unionByName(later.drop("batch"))
        ran_out = F.col("opened_at") < _shifted(F.lit(now), -hours)
        if before is not None:
            ran_out &= F.col("opened_at") >= _shifted(F.lit(before), -hours)
        concerned = rows.where(ran_out).select("return_id").union(own.select("return_id"))
        raised = _partials_with_batch(spark, f"{work_dir}/raised", "return_id string, batch int").where(F.col("batch") < batch_id)
        overdue = _overdue(_first_times(rows.join(concerned, "return_id", "left_semi")), F.lit(now), hours)
        overdue.join(raised, "return_id", "left_anti").write.mode("overwrite").parquet(f"{work_dir}/raised/batch={batch_id}")

    return _state_writer(work_dir, _WAITING_SCHEMA, _first_times, _waiting_partial, raise_overdue)


def stream_escalations(
    spark: SparkSession, feed_dir: str, work_dir: str, files_per_trigger: int | None = None, hours: int = ESCALATE_AFTER_HOURS,
) -> None:
    """Escalate returns that stay unresolved, as soon as the feed's time has passed their limit.

    A return is raised once, in ``<work_dir>/raised``, whether or not another record
    of it arrives. A batch that is repeated after a stop replaces its own output, so
    nothing is raised twice or lost.
    """
    run_available(read_feed_stream(spark, feed_dir, files_per_trigger), work_dir, _escalation_writer(work_dir, hours), "feed_sla_escalations")


def final_escalations(spark: SparkSession, work_dir: str, hours: int = ESCALATE_AFTER_HOURS) -> DataFrame:
    """All escalations of the feed read so far: ``return_id, opened_at, escalated_at, resolved_at``."""
    waiting = merge_states(spark, work_dir, _WAITING_SCHEMA, _first_times)
    now = waiting.agg(F.max("last_received_at")).first()[0]
    return _overdue(waiting, F.lit(now).cast("timestamp"), hours)


def raised_escalations(spark: SparkSession, work_dir: str) -> DataFrame:
    """The escalations as they were raised while the stream ran."""
    schema = "return_id string, opened_at timestamp, escalated_at timestamp, resolved_at timestamp, batch int"
    return _partials_with_batch(spark, f"{work_dir}/raised", schema).drop("batch")


FEED_ESCALATIONS_SQL = """
WITH r AS (SELECT return_id, MIN(received_at) FILTER (WHERE resolution_type IS NULL) AS opened_at,
                  MIN(received_at) FILTER (WHERE resolution_type IS NOT NULL) AS resolved_at
           FROM return_feed GROUP BY 1)
SELECT return_id, opened_at, opened_at + INTERVAL 72 HOURS AS escalated_at, resolved_at FROM r
WHERE opened_at + INTERVAL 72 HOURS < (SELECT MAX(received_at) FROM return_feed)
  AND (resolved_at IS NULL OR resolved_at > opened_at + INTERVAL 72 HOURS)
"""


def _partials_with_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# The final results of the streams stated over the whole feed at once, for tests.
_ARRIVAL_DAY_SQL = "CAST(timezone('UTC', received_at) AS DATE)"
_LAG_SQL = f"({_ARRIVAL_DAY_SQL} - (return_date + CAST(coalesce(resolution_days, 0) AS INTEGER)))"

FEED_DAILY_ARRIVALS_SQL = f"""
SELECT {_ARRIVAL_DAY_SQL} AS arrival_date, COUNT(*) AS records, COUNT(DISTINCT return_id) AS distinct_returns,
       COUNT(*) FILTER (WHERE {_LAG_SQL} > 30) AS late_records
FROM return_feed GROUP BY 1 ORDER BY 1
"""

FEED_RETURN_SPIKES_SQL = f"""
WITH p AS (SELECT {_ARRIVAL_DAY_SQL} AS arrival_date, product_id, COUNT(*) AS records FROM return_feed GROUP BY 1, 2),
d AS (SELECT arrival_date, SUM(records) AS day_records FROM p GROUP BY 1)
SELECT p.arrival_date, p.product_id, p.records, CAST(d.day_records AS BIGINT) AS day_records,
       {ratio_sql('100 * p.records', 'd.day_records', 2)} AS share_pct
FROM p JOIN d ON p.arrival_date = d.arrival_date
WHERE p.records >= 3 AND 100 * p.records >= 5 * d.day_records
ORDER BY 1, 2
"""

FEED_STREAM_KPIS_SQL = f"""
WITH cur AS ({FEED_LATEST_STATE_SQL})
SELECT COUNT(*) AS returns, COUNT(*) FILTER (WHERE resolution_type IS NULL) AS open_returns,
       COUNT(*) FILTER (WHERE resolution_type IS NOT NULL) AS closed_returns,
       {m.SQL_TOTAL_COST} AS total_cost, {m.SQL_AVG_CSAT} AS avg_csat, {m.SQL_AVG_DAYS} AS avg_resolution_days
FROM cur
"""

FEED_CATEGORY_COST_STREAM_SQL = f"""
WITH cur AS ({FEED_LATEST_STATE_SQL})
SELECT p.category, COUNT(*) AS returns, COUNT(cur.resolution_type) AS closed_returns,
       coalesce(CAST(SUM(CAST(cur.return_cost * 100 AS BIGINT)) AS DOUBLE) / 100, 0.0) AS total_cost
FROM cur LEFT JOIN product_catalog p ON cur.product_id = p.product_id
GROUP BY p.category ORDER BY p.category NULLS FIRST
"""
