"""Merge the feed into the stored history and incrementally refresh the monthly revenue table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.lookup import join_null_safe
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.sales.revenue import monthly_revenue
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.line_store import LineStore
from tillroll.sources.tables import read_feed, read_history
from tillroll.sources.versioned import VersionedTable

MONTH_KEYS = ["year", "month"]
MONTHLY_SCHEMA = "year int, month int, revenue double, orders bigint"


def get_history_store(spark: SparkSession, root: str) -> LineStore:
    """Return the ``clean_lines`` table under ``root``; ``origin`` is "history" or "feed"."""
    return LineStore(spark, f"{root}/clean_lines", labels=["origin"])


def get_monthly_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the ``monthly_revenue`` table under ``root``, which is upserted by month."""
    return VersionedTable(spark, f"{root}/monthly_revenue", MONTHLY_SCHEMA, MONTH_KEYS)


def overwrite_history(raw_history: DataFrame, store: LineStore) -> None:
    """Overwrite the stored history with the clean lines of an export."""
    lines = clean_lines(raw_history, by_date=True)
    store.replace(lines.withColumn("origin", lit("history")), arranged=True)


def get_new_feed_lines(raw_feed: DataFrame, store: LineStore) -> DataFrame:
    """Return the clean feed lines that aren't stored yet, regardless of how late they arrive."""
    return store.unseen(clean_lines(raw_feed)).withColumn("origin", lit("feed"))


def merge_feed(raw_feed: DataFrame, store: LineStore) -> None:
    """Insert new feed lines. Idempotent: a rerun after a failure adds only the missing lines."""
    store.append(get_new_feed_lines(raw_feed, store))


def refresh_monthly_revenue(
    raw_feed: DataFrame, store: LineStore, table: VersionedTable
) -> DataFrame:
    """Merge the feed and recompute the months with new lines, without scanning other months.

    Returns the full table, with ``row_status`` "inserted", "updated" or "unchanged". The monthly
    totals are upserted before the lines are appended, so a retry is safe: any lines left unmerged
    by a failure are still new to the next run, which recomputes the same totals for their months.
    """
    existing_months = table.read().select(*MONTH_KEYS, lit(True).alias("known"))
    new_lines = get_new_feed_lines(raw_feed, store)
    month_lines = (
        store.read_months_of(new_lines)
        .select(*new_lines.columns)
        .unionByName(new_lines)
    )
    table.upsert(monthly_revenue(month_lines), table.next_version())
    store.append(new_lines)

    affected_months = monthly_revenue(new_lines).select(
        *MONTH_KEYS, lit(True).alias("touched")
    )
    joined = join_null_safe(
        join_null_safe(table.read(), existing_months, MONTH_KEYS, "left"),
        affected_months,
        MONTH_KEYS,
        "left",
    )
    status = (
        when(col("known").isNull(), "inserted")
        .when(col("touched"), "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("row_status", status).drop("known", "touched")


def run_merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Initialize the history store if needed, merge the feed into it, and return all its lines."""
    store = get_history_store(
        spark, resolve_output_folder(spark, output_root, "merged_history")
    )
    if not store.exists():
        overwrite_history(read_history(spark, data_dir), store)
    merge_feed(read_feed(spark, data_dir), store)
    return cast_decimals_to_double(store.read().drop(*MONTH_KEYS))


def run_refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Initialize the history store and monthly table if needed, then apply the feed to both."""
    root = resolve_output_folder(spark, output_root, "refreshed_history")
    store = get_history_store(spark, root)
    table = get_monthly_table(spark, root)
    if table.next_version() == 0:
        overwrite_history(read_history(spark, data_dir), store)
        table.replace(monthly_revenue(store.read()), 0)
    return refresh_monthly_revenue(read_feed(spark, data_dir), store, table)
