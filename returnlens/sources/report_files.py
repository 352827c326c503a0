"""Report outputs: nine CSV report folders and the dashboard's JSON bundle.

Reports are small aggregates, so each is written as a single CSV file in
report order. The bundle is assembled on the cluster as one JSON document:
each report becomes an ordered array of row objects.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.operators import recommend, reports, slicing

# Report name -> operator, in the order the reports are written.
REPORT_BUILDERS = {
    "kpi_summary": reports.kpi_summary,
    "category_analysis": reports.category_analysis,
    "region_analysis": reports.region_analysis,
    "reason_analysis": reports.reason_analysis,
    "monthly_trend": reports.monthly_trend,
    "sla_buckets": reports.sla_buckets,
    "resolution_types": reports.resolution_types,
    "category_reason_heatmap": reports.category_reason_heatmap,
    "recommendations": recommend.recommendations,
}

# Bundle key -> report whose rows it holds, in bundle order (after the summary).
BUNDLE_PANELS = {
    "by_category": "category_analysis",
    "by_region": "region_analysis",
    "by_reason": "reason_analysis",
    "monthly": "monthly_trend",
    "sla": "sla_buckets",
    "resolution": "resolution_types",
    "heatmap": "category_reason_heatmap",
    "recommendations": "recommendations",
}
HEATMAP_CELLS_IN_BUNDLE = 20


def build_reports(returns: DataFrame, base: DataFrame | None = None) -> dict[str, DataFrame]:
    """All nine reports of the reporting job, keyed by report name.

    With ``base`` (the persisted :func:`returnlens.operators.reports.report_base`
    of ``returns``) every report rolls up from it, and only the distinct
    counts of the summary read the returns again.
    """
    if base is None:
        return {name: build(returns) for name, build in REPORT_BUILDERS.items()}
    built = {"kpi_summary": reports.kpi_summary(returns, base)}
    for name, keys in reports.REPORT_KEY_SETS.items():
        if name != "kpi_summary":
            built[name] = REPORT_BUILDERS[name](reports.base_for(base, keys))
    built["recommendations"] = recommend.recommendations(
        reports.base_for(base, ("category", "return_reason")), regions=reports.base_for(base, ("region",))
    )
    return built


def _plain_number(c: Column) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    text = c.cast("decimal(38,10)").cast("string")
    return F.when(c.isNull(), None).otherwise(F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ""))


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text, so large amounts never print as 1.2E7."""
    return df.select(
        *[
            _plain_number(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def persist_reports(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Persist each report (small aggregates), so writing, counting and the
    bundle reuse one computation of each."""
    return {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in built.items()}


def unpersist_reports(built: dict[str, DataFrame]) -> None:
    for df in built.values():
        df.unpersist()


def write_reports(spark: SparkSession, built: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report to ``<out_dir>/<name>`` as one CSV file with a header,
    rows in report order, replacing earlier files. Returns ``report_name,
    row_count`` with the number of data rows written for each report."""
    counts = []
    for name, df in built.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        csv_ready(df).coalesce(1).write.mode("overwrite").option("header", "true").option(
            "ignoreLeadingWhiteSpace", "false"
        ).option("ignoreTrailingWhiteSpace", "false").csv(path)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def _ordered_rows(df: DataFrame, limit: int | None = None) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs, in ``df``'s order.

    After a global sort, ``monotonically_increasing_id`` grows with the sort
    order (partition index, then position), so sorting the collected
    (rank, row) pairs restores the report order. ``limit`` keeps the first rows of that order.
    """
    ranked = df.select(F.monotonically_increasing_id().alias("_rank"), F.struct(*df.columns).alias("_row"))
    if limit is not None:
        ranked = ranked.orderBy("_rank").limit(limit)
    return ranked.agg(F.sort_array(F.collect_list(F.struct("_rank", "_row"))).alias("_pairs")).select(
        F.coalesce(F.transform("_pairs", lambda p: p["_row"]), F.array()).alias("_rows")
    )


def dashboard_bundle(built: dict[str, DataFrame], generated_at: str | None = None) -> DataFrame:
    """One row: ``generated_at`` and ``bundle``, the dashboard's JSON document.

    Keys in order: generated_at, summary (the kpi_summary row), the six report
    panels, the first 20 heatmap cells, and the recommendations. Row objects
    keep the report column names; nulls stay as JSON null.
    """
    stamp = generated_at or datetime.now(timezone.utc).isoformat(timespec="seconds")
    summary = built["kpi_summary"].limit(1).select(F.struct(*built["kpi_summary"].columns).alias("summary"))
    frame = summary
    for key, report in BUNDLE_PANELS.items():
        limit = HEATMAP_CELLS_IN_BUNDLE if key == "heatmap" else None
        frame = frame.crossJoin(_ordered_rows(built[report], limit).withColumnRenamed("_rows", key))
    doc = F.struct(F.lit(stamp).alias("generated_at"), "summary", *BUNDLE_PANELS)
    return frame.select(
        F.lit(stamp).alias("generated_at"), F.to_json(doc, {"ignoreNullFields": "false"}).alias("bundle")
    )


def write_bundle(bundle: DataFrame, path: str) -> None:
    """Write the bundle document as one JSON text file in ``path``, replacing the earlier one."""
    bundle.select("bundle").coalesce(1).write.mode("overwrite").text(path)


def read_bundle(spark: SparkSession, path: str) -> DataFrame:
    """The written bundle as ``generated_at, bundle``."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.generated_at").alias("generated_at"),
                       F.col("value").alias("bundle"))


# Column headers of the dashboard's heatmap export, in file order.
EXPORT_HEADERS = ("Category", "Return Reason", "Volume", "Total Cost", "Avg Cost", "Avg CSAT")


def heatmap_export_rows(
    returns: DataFrame, category: str | None = None, reason: str | None = None, k: int = 20
) -> DataFrame:
    """The heatmap table's rows under the export headers, both costs as 2-decimal numbers."""
    detail = slicing.heatmap_detail(returns, category=category, reason=reason, k=k)
    names = dict(zip(("category", "return_reason", "cnt", "total_cost", "avg_cost", "avg_csat"), EXPORT_HEADERS))
    money = {"total_cost", "avg_cost"}
    return detail.select(
        *[(F.col(c).cast("decimal(20,2)") if c in money else F.col(c)).alias(h) for c, h in names.items()]
    )


def export_heatmap_csv(
    returns: DataFrame,
    out_dir: str,
    as_of: date | None = None,
    category: str | None = None,
    reason: str | None = None,
    k: int = 20,
) -> str:
    """Write the dashboard's heatmap export, ``<out_dir>/returns_export_<date>``, as
    one CSV file with a header; returns its folder. ``as_of`` defaults to
    today's UTC date; the filters are those of the heatmap table."""
    stamp = (as_of or datetime.now(timezone.utc).date()).isoformat()
    path = f"{out_dir.rstrip('/')}/returns_export_{stamp}"
    rows = heatmap_export_rows(returns, category=category, reason=reason, k=k)
    rows.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    return path
