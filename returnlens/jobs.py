"""Ready-to-run jobs: each reads the stored tables from a data folder, runs one
query over the whole tables and returns the result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet dataset
per table (``product_returns.parquet``, ``return_feed.parquet``,
``product_catalog.parquet``, ``customer_accounts.parquet``,
``category_profile.parquet``). Jobs that write (reports, stores, quarantine
tables, streams) write under a fresh folder in the session's checkpoint
folder, which must be shared storage on a cluster.
"""

from __future__ import annotations

from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import (
    analysis,
    approx,
    feed,
    forecast,
    graph,
    kpis,
    prepare,
    profiles,
    quality,
    recommend,
    reports,
    risk_model,
    sales,
    slicing,
    standardise,
    statistics,
    trends,
)
from returnlens.plans import feed_history, merge_job
from returnlens.plans.report_job import run_report_job, run_report_job_from_csv
from returnlens.plans.workspace import materialise, run_folder
from returnlens.sources import csv_files, csv_intake, report_files, store
from returnlens.sources.sql import CATEGORY_CATALOG_SQL, run_sql
from returnlens.sources.tables import (
    read_base_tables,
    read_category_profile,
    read_customers,
    read_feed,
    read_products,
    read_returns,
    table_path,
)
from returnlens.streaming import feed_stream

# ----------------------------------------------------------- loading, storage


def returns_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole reporting job into a fresh folder; return the closing summary."""
    return run_report_job(spark, data_dir, run_folder(spark, "report-run"))


def returns_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded from the fact table and both dimensions."""
    return quality.table_counts(read_base_tables(spark, data_dir))


def returns_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared constraint, per table, rule and column."""
    return quality.constraint_audit(read_base_tables(spark, data_dir))


def returns_store_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three tables (fact by year and month) and read the fact back."""
    paths = store.write_tables(read_base_tables(spark, data_dir), run_folder(spark, "store"))
    return store.read_stored_returns(spark, paths["product_returns"])


def returns_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three tables as CSV, read them back typed; return the fact."""
    back = csv_files.csv_round_trip(spark, read_base_tables(spark, data_dir), run_folder(spark, "csv"))
    return back["product_returns"]


def returns_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three tables as CSV and run the reporting job from those files."""
    folder = run_folder(spark, "csv-report")
    csv_files.write_tables_csv(read_base_tables(spark, data_dir), f"{folder}/csv")
    return run_report_job_from_csv(spark, f"{folder}/csv", f"{folder}/out")


def returns_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as another system might, take the files in, and return the records read, stored and rejected.

    The exports have other names and the columns in reverse order, and write an unknown cost or price as n/a.
    """
    folder = run_folder(spark, "csv-exports")
    for name, df in read_base_tables(spark, data_dir).items():
        marked = {c: F.coalesce(F.col(c).cast("string"), F.lit("n/a")) for c in ("return_cost", "unit_price") if c in df.columns}
        csv_files.write_table_csv(df.withColumns(marked).select(*reversed(df.columns)), f"{folder}/export-{name}")
    return csv_intake.take_in_csv(
        spark, f"{folder}/stored", f"{folder}/quarantine", *(f"{folder}/export-{name}" for name in csv_intake.TABLES.values()))


def report_files_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine report CSV folders; return rows written per report."""
    returns = read_returns(spark, data_dir)
    base = reports.report_base(returns).persist(StorageLevel.MEMORY_AND_DISK)
    built = report_files.persist_reports(report_files.build_reports(returns, base))
    try:
        return report_files.write_reports(spark, built, run_folder(spark, "reports"))
    finally:
        report_files.unpersist_reports(built)
        base.unpersist()


def dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the dashboard JSON bundle; return it as written."""
    returns = read_returns(spark, data_dir)
    base = reports.report_base(returns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bundle = report_files.dashboard_bundle(report_files.build_reports(returns, base))
        folder = run_folder(spark, "bundle")
        report_files.write_bundle(bundle, folder)
    finally:
        base.unpersist()
    return report_files.read_bundle(spark, folder)


def heatmap_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's heatmap CSV export and read it back."""
    path = report_files.export_heatmap_csv(read_returns(spark, data_dir), run_folder(spark, "export"))
    return spark.read.option("header", "true").option("enforceSchema", "false").schema(
        "`Category` string, `Return Reason` string, `Volume` bigint, `Total Cost` decimal(20,2), "
        "`Avg Cost` decimal(20,2), `Avg CSAT` double"
    ).csv(path)


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad-hoc SQL statement over the three tables."""
    return run_sql(spark, read_base_tables(spark, data_dir), CATEGORY_CATALOG_SQL)


# ------------------------------------------------------------- preparation


def returns_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records in the 18-column returns layout, enriched from the dimensions."""
    raw = read_feed(spark, data_dir).drop("received_at")
    return prepare.enrich_returns(raw, read_products(spark, data_dir), read_customers(spark, data_dir))


def return_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated handling cost of every return from price and category."""
    return prepare.estimate_return_cost(read_returns(spark, data_dir), read_category_profile(spark, data_dir))


# ------------------------------------------------------------------- feed


def feed_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current (most recently received) record of every return in the feed."""
    return feed.latest_state(read_feed(spark, data_dir))


def returns_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a store over the fact table; return the merged table."""
    folder = run_folder(spark, "returns-store")
    merge_job.adopt_table(spark, folder, table_path(data_dir, "product_returns"))
    merge_job.apply_feed(
        spark, folder, read_feed(spark, data_dir), read_products(spark, data_dir), read_customers(spark, data_dir)
    )
    return merge_job.read_current(spark, folder)


def returns_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every return in the feed; return each month as known at its end."""
    history = feed_history.add_to_history(spark, run_folder(spark, "feed-history"), read_feed(spark, data_dir))
    return feed_history.close_months(history)


def feed_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution time observed in the feed against the stated days, per return."""
    return feed.observed_resolution_times(read_feed(spark, data_dir))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed records arrive, per month of return date."""
    return feed.late_arrivals(read_feed(spark, data_dir))


def feed_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns still open in the feed, with days open."""
    return feed.open_backlog(read_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing feed records, merge the clean ones; return the quarantine."""
    folder = run_folder(spark, "feed-ingest")
    store_dir, quarantine_dir = f"{folder}/returns", f"{folder}/quarantine"
    merge_job.adopt_table(spark, store_dir, table_path(data_dir, "product_returns"))
    merge_job.ingest_feed(spark, store_dir, quarantine_dir, read_feed(spark, data_dir),
                          read_products(spark, data_dir), read_customers(spark, data_dir))
    return feed.broken_feed_rules(spark.read.parquet(quarantine_dir))


def returns_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one line per stored row and broken constraint."""
    folder = run_folder(spark, "returns-quarantine")
    bad = quality.quarantine_returns(read_returns(spark, data_dir), read_products(spark, data_dir),
                                     read_customers(spark, data_dir))
    bad.write.parquet(folder)
    return quality.broken_return_rules(spark.read.parquet(folder))


def returns_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored returns cleaned to one row per return id."""
    return quality.dedup_returns(read_returns(spark, data_dir))


# -------------------------------------------------------------- streaming


def _feed_path(data_dir: str) -> str:
    """The feed table as a glob, which a stream can read as one file or as a folder of part files."""
    return table_path(data_dir, "return_feed")[:-1] + "[t]"


def feed_stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return KPIs over current return states."""
    work = run_folder(spark, "stream-kpis")
    feed_stream.stream_kpis(spark, _feed_path(data_dir), work)
    return feed_stream.final_kpis(spark, work)


def feed_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return record counts per arrival day."""
    work = run_folder(spark, "stream-arrivals")
    feed_stream.stream_daily_arrivals(spark, _feed_path(data_dir), work)
    return feed_stream.final_daily_arrivals(spark, work)


def feed_return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return products with unusual shares of a day's records."""
    work = run_folder(spark, "stream-spikes")
    feed_stream.stream_return_spikes(spark, _feed_path(data_dir), work)
    return feed_stream.final_return_spikes(spark, work)


def feed_category_cost_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with the catalog and return current cost per category."""
    work = run_folder(spark, "stream-category-cost")
    feed_stream.stream_category_cost(spark, _feed_path(data_dir), work)
    return feed_stream.final_category_cost(spark, work, read_products(spark, data_dir))


def feed_sla_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the returns left unresolved for three days."""
    work = run_folder(spark, "stream-escalations")
    feed_stream.stream_escalations(spark, _feed_path(data_dir), work)
    return feed_stream.final_escalations(spark, work)


# -------------------------------------------------------- reports and KPIs


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of all returns."""
    return reports.kpi_summary(read_returns(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, cost, time, CSAT and share per category."""
    return reports.category_analysis(read_returns(spark, data_dir))


def region_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, cost, time and CSAT per region."""
    return reports.region_analysis(read_returns(spark, data_dir))


def reason_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, cost, CSAT, time and share per reason."""
    return reports.reason_analysis(read_returns(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, cost, time and CSAT."""
    return reports.monthly_trend(read_returns(spark, data_dir))


def sla_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per resolution-time service-level bucket."""
    return reports.sla_buckets(read_returns(spark, data_dir))


def resolution_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, CSAT, time and cost per resolution type."""
    return reports.resolution_types(read_returns(spark, data_dir))


def category_reason_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category and reason cell, costliest first."""
    return reports.category_reason_heatmap(read_returns(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three cost-quantified recommendations chosen from the data."""
    return recommend.recommendations(read_returns(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline numbers."""
    return recommend.headline_findings(read_returns(spark, data_dir))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct returns per distinct order with a return."""
    return kpis.return_rate(read_returns(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded share of returns per category."""
    return kpis.category_share(read_returns(spark, data_dir))


def region_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per region, costliest first."""
    return kpis.region_cost(read_returns(spark, data_dir))


def resolution_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-level buckets under the KPI column names."""
    return kpis.resolution_sla(read_returns(spark, data_dir))


def reason_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSAT, cost and time per reason."""
    return kpis.reason_csat(read_returns(spark, data_dir))


def monthly_volume_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns and cost keyed by year, month and quarter."""
    return kpis.monthly_volume_cost(read_returns(spark, data_dir))


def resolution_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSAT, time and cost per resolution type."""
    return kpis.resolution_effectiveness(read_returns(spark, data_dir))


def high_value_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costliest category and reason pairs among high-priced products."""
    return kpis.high_value_returns(read_returns(spark, data_dir))


def customer_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, customers and returns per customer by tier."""
    return kpis.customer_tier_analysis(read_returns(spark, data_dir))


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-returned catalog products."""
    return kpis.top_returned_products(read_returns(spark, data_dir), read_products(spark, data_dir))


# ---------------------------------------------------------------- analyses


def reason_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto ranking of return reasons."""
    return analysis.reason_pareto(read_returns(spark, data_dir))


def cost_heatmap_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty costliest category and reason cells."""
    return analysis.cost_heatmap_top(read_returns(spark, data_dir))


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, cost and time per year, quarter and category."""
    return analysis.seasonal_pattern(read_returns(spark, data_dir))


def resolution_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and category pairs with the slowest resolution."""
    return analysis.resolution_bottlenecks(read_returns(spark, data_dir))


def csat_by_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSAT and cost per number of resolution days."""
    return analysis.csat_by_resolution_days(read_returns(spark, data_dir))


def repeat_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the most returns above a threshold."""
    return analysis.repeat_returners(read_returns(spark, data_dir))


def defect_qc_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence for the quality-control recommendation."""
    return recommend.defect_qc_evidence(read_returns(spark, data_dir))


def listing_accuracy_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence for the listing recommendation."""
    return recommend.listing_accuracy_evidence(read_returns(spark, data_dir))


def region_sla_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence for the regional service-level recommendation."""
    return recommend.region_sla_evidence(read_returns(spark, data_dir))


# ----------------------------------------------------------------- slicing


def slice_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns of one dashboard slice (Electronics, 2025)."""
    return slicing.slice_returns(read_returns(spark, data_dir), category="Electronics", year=2025)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five KPI cards of one slice (Apparel, North, 2024)."""
    return slicing.kpi_cards(read_returns(spark, data_dir), category="Apparel", region="North", year=2024)


def filter_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report panels filtered on the dimensions each has."""
    return slicing.filter_panel(
        read_returns(spark, data_dir), category="Electronics", region="West", year=2025, reason="Changed Mind"
    )


def heatmap_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard heatmap table for Electronics."""
    return slicing.heatmap_detail(read_returns(spark, data_dir), category="Electronics")


def slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums and counts for every subset of the four filters."""
    return slicing.slice_cube(read_returns(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the four filter drop-downs."""
    return slicing.filter_options(read_returns(spark, data_dir))


# ------------------------------------------------------- profiles, trends


def customer_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One return profile per customer account."""
    return profiles.customer_return_profile(read_customers(spark, data_dir), read_returns(spark, data_dir))


def product_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One return profile per catalog product."""
    return profiles.product_return_profile(read_products(spark, data_dir), read_returns(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most-returned products per category."""
    return profiles.top_products_per_category(read_returns(spark, data_dir), read_products(spark, data_dir))


def tier_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and rank of each return reason within each customer tier."""
    return profiles.tier_reason_mix(read_returns(spark, data_dir))


def reason_pareto_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto ranking of reasons within each category."""
    return profiles.reason_pareto_by_category(read_returns(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in returns per category."""
    return trends.monthly_category_growth(read_returns(spark, data_dir))


def daily_return_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns with trailing 7- and 30-day totals."""
    return trends.daily_return_rolling(read_returns(spark, data_dir))


def region_month_sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returns over the 5-day target per region and month."""
    return trends.region_month_sla_breach(read_returns(spark, data_dir))


def year_over_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and cost per category, 2025 against 2024."""
    return trends.year_over_year_category(read_returns(spark, data_dir))


# --------------------------------------------------- statistics and models


def csat_days_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of resolution days and CSAT, overall and per reason."""
    return statistics.csat_days_correlation(read_returns(spark, data_dir))


def returns_per_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of returns and customers spanned."""
    return statistics.returns_per_order_distribution(read_returns(spark, data_dir))


def cost_to_price_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost as a share of product price per category."""
    return statistics.cost_to_price_ratio_by_category(read_returns(spark, data_dir))


def return_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category cost-to-price slope against the planned multiplier."""
    return statistics.return_cost_model(read_returns(spark, data_dir), read_category_profile(spark, data_dir))


def shared_order_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers linked through shared orders."""
    return graph.shared_order_customer_groups(read_returns(spark, data_dir))


def csat_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the low-CSAT model and report held-out quality."""
    return risk_model.csat_risk_model(read_returns(spark, data_dir))


# ------------------------------------------------------- approximate answers


def approx_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate from sketched distinct counts."""
    return approx.approx_return_rate(read_returns(spark, data_dir))


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct customers per region."""
    return approx.approx_distinct_customers_by_region(read_returns(spark, data_dir))


def approx_resolution_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate resolution-day percentiles per region."""
    return approx.approx_resolution_days_quantiles(read_returns(spark, data_dir))


def approx_cost_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cost percentiles per category."""
    return approx.approx_cost_quantiles_by_category(read_returns(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products above 1% of returns, from bounded summaries."""
    return approx.heavy_hitter_products(read_returns(spark, data_dir))


# ------------------------------------------------- sales and stored lookups


def true_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per order placed, by order month."""
    return sales.true_return_rate(spark.read.parquet(table_path(data_dir, "sales_lines")), read_returns(spark, data_dir))


def slice_cube_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the slice cube and answer 36 combinations of dashboard filters from it."""
    cube = materialise(slicing.slice_cube(read_returns(spark, data_dir)), run_folder(spark, "slice-cube"))
    choices = product((None, "Electronics", "Apparel"), (None, "South", "Nowhere"), (None, 2025), (None, "Changed Mind"))
    return slicing.lookup_slices(cube, list(choices))


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per unit sold of every product, beside its category's rate."""
    return sales.product_return_rate(
        spark.read.parquet(table_path(data_dir, "sales_lines")), read_returns(spark, data_dir), read_products(spark, data_dir))


def returns_sales_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return checked against what was sold."""
    return sales.check_against_sales(read_returns(spark, data_dir), spark.read.parquet(table_path(data_dir, "sales_lines")))


def region_reason_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per region and reason with a trailing three-month mean."""
    return trends.region_reason_cost_trend(read_returns(spark, data_dir))


def return_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected returns and cost per category (in standard spelling) for the next three months."""
    returns = standardise.standardise_labels(read_returns(spark, data_dir), read_category_profile(spark, data_dir))
    return forecast.forecast_returns(returns)


def return_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the latest six months beside a plain yearly mean."""
    returns = standardise.standardise_labels(read_returns(spark, data_dir), read_category_profile(spark, data_dir))
    return forecast.backtest_forecast(returns)


def returns_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of unknown labels; return the returns with labels in standard spelling."""
    returns, categories = read_returns(spark, data_dir), read_category_profile(spark, data_dir)
    standardise.unknown_labels(returns, categories).write.parquet(run_folder(spark, "unknown-labels"))
    return standardise.standardise_labels(returns, categories)


def returns_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and merge the feed, rebuild all reports from the merged table; return how each month changed."""
    folder = run_folder(spark, "daily-refresh")
    store_dir = f"{folder}/returns"
    merge_job.adopt_table(spark, store_dir, table_path(data_dir, "product_returns"))
    before = merge_job.read_current(spark, store_dir)
    merge_job.ingest_feed(spark, store_dir, f"{folder}/quarantine", read_feed(spark, data_dir),
                          read_products(spark, data_dir), read_customers(spark, data_dir))
    after = merge_job.read_current(spark, store_dir)
    run_report_job(spark, data_dir, folder, returns=after)
    return trends.published_changes(before, after)


def expected_returns_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns still to come from orders already placed, and their cost."""
    return sales.expected_returns_reserve(spark.read.parquet(table_path(data_dir, "sales_lines")), read_returns(spark, data_dir))


def products_returned_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that come back from the same orders."""
    return sales.products_returned_together(spark.read.parquet(table_path(data_dir, "sales_lines")), read_returns(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed return cost from 2024 to 2025, per category, region and reason in standard spelling."""
    return trends.cost_change_drivers(
        standardise.standardise_labels(read_returns(spark, data_dir), read_category_profile(spark, data_dir)))
