"""Estimate each product's price elasticity of demand.

A product's line count is modelled as a share of the shop total, which controls for weekday effects,
growth and shop-wide seasonality. That share has a fixed effect per eight-week period, which
controls for the product's own seasonality and life cycle. Within a period it is proportional to the
list price raised to the elasticity, so only weeks around a price increase or promotion inform the
estimate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    log,
    median,
    struct,
    when,
)

from tillroll.functions.dates import epoch_day
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.plans.products.stockouts import build_cumulative_sales_lookup
from tillroll.sources.folders import materialize

# Lines with at least this many units may have a bulk discount. They count as demand but are
# ignored when inferring the list price.
BULK_UNITS = 48
# Daily prices off the product's median by more than this factor are treated as data entry errors.
PRICE_OUTLIER_FACTOR = 2
PERIOD_DAYS = 56
# A weak zero-mean prior keeps the estimate finite when all sales occur at a single price.
PRIOR_STDDEV = 10.0
NEWTON_STEPS = 20
Z_CRITICAL_95 = 1.96


def estimate_price_elasticity(
    lines: DataFrame, bulk_units: int = BULK_UNITS
) -> DataFrame:
    """Estimate ``elasticity`` per stock code: the percent change in lines per 1% price increase.

    ``std_error`` is adjusted for overdispersion, and ``low`` and ``high`` bound the 95% confidence
    interval. All four are null for a stock code whose price never changed within a period.
    """

    def fit_poisson(table: pa.Table) -> pa.Table:
        """Fit a Poisson regression with period fixed effects on at most one row per calendar day."""
        table = table.sort_by("day")
        observed, exposure, log_price = (
            table[name].to_numpy() for name in ("lines", "trade", "log_price")
        )
        period = np.unique(table["day"].to_numpy() // PERIOD_DAYS, return_inverse=True)[
            1
        ]
        slope = std_error = None
        if ((np.diff(log_price) != 0) & (np.diff(period) == 0)).any():
            slope = 0.0
            log_price = log_price - log_price.mean()
            for _ in range(NEWTON_STEPS):
                shares = exposure * np.exp(slope * log_price)
                shares /= np.bincount(period, shares)[period]
                expected = shares * np.bincount(period, observed)[period]
                centred = log_price - np.bincount(period, shares * log_price)[period]
                information = expected @ centred**2 + PRIOR_STDDEV**-2
                slope += np.clip(
                    (observed @ centred - slope / PRIOR_STDDEV**2) / information, -1, 1
                )
            residual_dof = max(len(observed) - period[-1] - 2, 1)
            dispersion = ((observed - expected) ** 2 / expected).sum() / residual_dof
            std_error = np.sqrt(max(dispersion, 1) / information)
        estimates = {"elasticity": slope, "std_error": std_error}
        return pa.table(
            {
                "stock_code": table["stock_code"][:1],
                "line_count": [observed.sum()],
                **{
                    name: pa.array([value], pa.float64())
                    for name, value in estimates.items()
                },
            }
        )

    schema = "stock_code string, line_count long, elasticity double, std_error double"
    fitted = (
        _aggregate_daily_sales(lines, bulk_units)
        .groupBy("stock_code")
        .applyInArrow(fit_poisson, schema)
    )
    estimate = col("elasticity")
    margin = Z_CRITICAL_95 * col("std_error")
    return fitted.withColumns({"low": estimate - margin, "high": estimate + margin})


def _aggregate_daily_sales(lines: DataFrame, bulk_units: int) -> DataFrame:
    """Return ``lines``, ``log_price`` and shop-wide exposure (``trade``) per stock code and day.

    Prices are observed only on days with sales, so each such day's exposure also covers half of
    the sales gaps before and after it.
    """
    list_price_count = count_if(col("quantity") < bulk_units).alias("votes")
    price_candidate = when(col("votes") > 0, struct("votes", "unit_price"))
    daily_sales = materialize(
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy("stock_code", epoch_day().alias("day"), "unit_price")
        .agg(count("*").alias("lines"), list_price_count)
        .groupBy("stock_code", "day")
        .agg(
            F.sum("lines").alias("lines"),
            F.max(price_candidate)["unit_price"].alias("price"),
        )
    )
    product_window = Window.partitionBy("stock_code")
    day_window = product_window.orderBy("day")
    median_price = median("price").over(product_window)
    is_valid_price = col("price").between(
        median_price / PRICE_OUTLIER_FACTOR, median_price * PRICE_OUTLIER_FACTOR
    )
    filled_price = coalesce(
        last("price", ignorenulls=True).over(day_window), "usual", lit(1.0)
    )
    start = col("opening") + coalesce(lag("closing").over(day_window), "opening")
    end = col("closing") + coalesce(lead("opening").over(day_window), "closing")
    return (
        build_cumulative_sales_lookup(daily_sales)
        .attach(daily_sales)
        .withColumns(
            {"usual": median_price, "price": when(is_valid_price, col("price"))}
        )
        .withColumns({"log_price": log(filled_price), "trade": (end - start) / 2})
        .select("stock_code", "day", "lines", "log_price", "trade")
    )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from the sales history."""
    return estimate_price_elasticity(load_clean_history(spark, data_dir))
