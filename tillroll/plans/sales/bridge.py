"""Year-over-year revenue bridge: volume, price and assortment effects per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, unix_date

from tillroll.functions.dates import month_start
from tillroll.functions.money import cast_decimals_to_double, mean_in_cents, sum_where
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize_with_metrics


def compute_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into four effects.

    The effects sum to ``revenue`` minus ``revenue_before``, to the cent. For a stock code sold in
    both periods, ``volume_effect`` is the change in units at the prior-year average price, and
    ``price_effect`` is the remainder. Codes sold in only one period contribute to
    ``launched_effect`` or ``dropped_effect``. The first year produces no rows.
    """
    sales, date_bounds = materialize_with_metrics(
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy(month_start(), "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")),
        first=F.min(unix_date(add_months("month_start", 12))),
        last=F.max(unix_date("month_start")),
    )
    prior_year_sales = sales.select(
        add_months("month_start", 12).alias("month_start"),
        "stock_code",
        col("units").alias("units_before"),
        col("revenue").alias("revenue_before"),
    )
    revenue = col("revenue")
    prior_revenue = col("revenue_before")
    revenue_at_prior_price = mean_in_cents(
        prior_revenue * col("units"), col("units_before")
    )
    in_both_periods = revenue.isNotNull() & prior_revenue.isNotNull()
    return (
        sales.join(prior_year_sales, ["month_start", "stock_code"], "full")
        .filter(
            unix_date("month_start").between(date_bounds["first"], date_bounds["last"])
        )
        .groupBy("month_start")
        .agg(
            sum_where(prior_revenue.isNotNull(), prior_revenue).alias("revenue_before"),
            sum_where(in_both_periods, revenue_at_prior_price - prior_revenue).alias(
                "volume_effect"
            ),
            sum_where(in_both_periods, revenue - revenue_at_prior_price).alias(
                "price_effect"
            ),
            sum_where(prior_revenue.isNull(), revenue).alias("launched_effect"),
            sum_where(revenue.isNull(), -prior_revenue).alias("dropped_effect"),
            sum_where(revenue.isNotNull(), revenue).alias("revenue"),
        )
    )


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly year-over-year growth into volume, price and assortment effects."""
    return cast_decimals_to_double(
        compute_revenue_bridge(load_clean_history(spark, data_dir))
    )
