"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from tillroll.functions.choices import first_match
from tillroll.functions.dates import epoch_day
from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double, mean_in_cents
from tillroll.operators.ordering import ntile, integer_divide, with_row_number
from tillroll.operators.top import get_top_n
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.sources.folders import materialize_with_metrics, publish

QUARTILES = 4
SCORE_COLUMNS = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
MEASURES = list(SCORE_COLUMNS)

# Published tables and their downstream consumers depend on these segment names.
CHAMPIONS = "Champions"
AT_RISK = "Clients a risque"
LOST = "Clients perdus"
REGULAR = "Clients reguliers"
SEGMENTS = (CHAMPIONS, AT_RISK, LOST, REGULAR)


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Compute ``last_purchase``, ``frequency`` (distinct orders) and ``monetary`` per customer."""
    return lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        countDistinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )


def rfm_measures(lines: DataFrame) -> DataFrame:
    """Compute the three RFM measures per customer, backed by a materialized table.

    ``recency`` is measured in calendar days up to the latest purchase in the dataset. It is null
    for customers without a valid date.
    """
    last_day = epoch_day("last_purchase")
    customers, metrics = materialize_with_metrics(
        compute_customer_totals(lines), last_day=F.max(last_day)
    )
    recency = metrics["last_day"] - last_day
    return customers.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def with_quartile_scores(
    customers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Score each measure from 1 (worst) to 4 (best) by exact quartiles, optionally per group.

    Ties are broken by customer ID, so scores are deterministic. Null recency sorts last and thus
    scores best. The three rankings share one distributed sort: each customer is exploded into
    three rows, each with one measure set and the others null.
    """

    def when_ranked_by(measure: str, value: Column) -> Column:
        return when(col("ranking") == MEASURES.index(measure), value)

    exploded = customers.withColumn("ranking", explode(lit(list(range(len(MEASURES))))))
    ranked = with_row_number(
        exploded.withColumns(
            {measure: when_ranked_by(measure, col(measure)) for measure in MEASURES}
        ),
        order=[
            "ranking",
            desc_nulls_last("recency"),
            "frequency",
            "monetary",
            "customer_id",
        ],
        within=group_cols,
    )
    # The rankings are consecutive and equal in size, so an offset gives the position within each.
    customer_count = integer_divide(col("group_size"), len(MEASURES))
    return (
        ranked.withColumns(
            {
                "pos": col("pos") - col("ranking") * customer_count,
                "group_size": customer_count,
            }
        )
        .withColumn("score", ntile(QUARTILES))
        .groupBy("customer_id", *group_cols)
        .agg(
            *[F.max(measure).alias(measure) for measure in MEASURES],
            *[
                F.max(when_ranked_by(measure, col("score"))).alias(score_col)
                for measure, score_col in SCORE_COLUMNS.items()
            ],
        )
    )


def with_segment(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``, the sum of the three scores, and the first matching ``segment``."""
    r_score, f_score, m_score = map(col, SCORE_COLUMNS.values())
    rfm_score = r_score + f_score + m_score
    rules = [
        (rfm_score >= 10, CHAMPIONS),
        ((f_score >= 3) & (m_score >= 3) & (r_score <= 2), AT_RISK),
        (rfm_score <= 5, LOST),
    ]
    return scored.withColumns(
        {"rfm_score": rfm_score, "segment": first_match(rules, REGULAR)}
    )


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM measures, quartile scores and segment."""
    return with_segment(with_quartile_scores(rfm_measures(lines)))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Return the size and mean spend of computed or published segments, largest first."""
    spend = F.sum(col("monetary").cast(MONEY_TYPE))
    summary = segments.groupBy("segment").agg(
        count("*").alias("customers"),
        mean_in_cents(spend, count("*")).alias("avg_monetary"),
    )
    return get_top_n(summary, len(SEGMENTS), "customers", ["segment"])


def run_rfm_segments(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the customer scores and segments for the history table as ``rfm_segments``."""
    return publish(
        rfm_segments(load_clean_history(spark, data_dir)), output_root, "rfm_segments"
    )


def run_rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean spend of each customer segment from the history table."""
    return cast_decimals_to_double(
        rfm_segment_summary(rfm_segments(load_clean_history(spark, data_dir)))
    )
