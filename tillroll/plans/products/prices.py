"""Product price history and detection of price outliers that suggest data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
)

from tillroll.functions.dates import utc_day
from tillroll.functions.money import cast_decimals_to_double, times
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import compute_exact_percentiles
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    load_clean_history,
    clean_lines,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.tables import read_history

OUTLIER_FACTOR = 5
MIN_PRICED_LINES = 10


def build_product_price_history(lines: DataFrame) -> DataFrame:
    """Build price validity periods per stock code; ``valid_to`` is the start of the next period.

    The daily price is the most frequent one, with ties broken by the lowest. Days without sales
    don't end a period. Window functions run on one row per code and day, regardless of sales volume.
    """
    daily_prices = (
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy("stock_code", utc_day().alias("day"), "unit_price")
        .agg(count("*").alias("lines"))
        .groupBy("stock_code", "day")
        .agg(
            min_by("unit_price", struct(-col("lines"), "unit_price")).alias(
                "unit_price"
            )
        )
    )
    day_window = Window.partitionBy("stock_code").orderBy("day")
    period_starts = daily_prices.select(
        "*",
        lag("unit_price").over(day_window).alias("price_before"),
        (
            count("*").over(Window.partitionBy("stock_code"))
            - row_number().over(day_window)
            + 1
        ).alias("days_left"),
    ).filter(~col("unit_price").eqNullSafe(col("price_before")))
    return period_starts.select(
        "stock_code",
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", default=0).over(day_window)).alias(
            "selling_days"
        ),
    )


def compute_median_prices(
    lines: DataFrame, min_lines: int = MIN_PRICED_LINES
) -> DataFrame:
    """Compute the exact ``median_price`` of each stock code with at least ``min_lines`` lines."""
    return (
        compute_exact_percentiles(
            drop_missing_stock_codes(lines), "unit_price", [50], ["stock_code"]
        )
        .filter(col("size") >= min_lines)
        .select("stock_code", col("p50").alias("median_price"))
    )


def is_price_outlier(factor: int = OUTLIER_FACTOR) -> Column:
    """Check whether a line is priced more than ``factor`` times above or below ``median_price``."""
    low, high = (func("unit_price", "median_price") for func in (least, greatest))
    return times(lit(1), high) > times(lit(factor), low)


def price_outlier_lines(
    raw_lines: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return the clean lines whose price is an outlier relative to their stock code's median.

    The raw lines are scanned a second time to find them. This is cheaper than materializing all
    clean lines, since the second pass only needs to deduplicate the few outliers.
    """
    median_lookup = Lookup(
        compute_median_prices(clean_lines(raw_lines)), ["stock_code"]
    )
    with_medians = median_lookup.attach(
        drop_missing_stock_codes(get_accepted_lines(raw_lines)), stored_keys=raw_lines
    )
    return with_medians.filter(is_price_outlier(factor)).distinct()


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price validity periods of every stock code in the sales history."""
    return cast_decimals_to_double(
        build_product_price_history(load_clean_history(spark, data_dir))
    )


def run_price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines in the sales history priced far from their product's median."""
    return cast_decimals_to_double(price_outlier_lines(read_history(spark, data_dir)))
