"""K-means customer clustering, as an alternative to rule-based RFM segmentation."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    map_from_arrays,
    sqrt,
    stddev_pop,
    struct,
)

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.customers.rfm import MEASURES, rfm_measures

FEATURE_COLUMNS = [f"scaled_{measure}" for measure in MEASURES]
NUM_RESTARTS = 10
MIN_TASKS, POINTS_PER_TASK = 8, 1_000_000
# Round for reproducibility: the last bits of a floating-point mean depend on task completion order.
ROUNDING_DIGITS = 12


def customer_clusters(lines: DataFrame, groups: int = 4, seed: int = 0) -> DataFrame:
    """Return each customer's ``cluster``, numbered by mean spend, and ``distance`` to its centroid.

    The features are ln(1 + value) of recency, frequency and spend, each standardized to zero mean
    and unit variance. Customers with no dated purchases are excluded.
    """
    points, num_points = _scale_features(
        rfm_measures(lines).filter(col("recency").isNotNull())
    )
    predictions, centroids = _assign_clusters(points, num_points, groups, seed)

    def lookup_by_label(values: list, data_type: str) -> Column:
        labels = lit([centroid.label for centroid in centroids]).cast("array<int>")
        return map_from_arrays(labels, lit(values).cast(f"array<{data_type}>"))[
            col("label")
        ]

    offsets = [
        col(feature)
        - lookup_by_label([centroid[feature] for centroid in centroids], "double")
        for feature in FEATURE_COLUMNS
    ]
    return predictions.select(
        "customer_id",
        *MEASURES,
        lookup_by_label(list(range(1, len(centroids) + 1)), "int").alias("cluster"),
        sqrt(sum(offset**2 for offset in offsets)).alias("distance"),
    )


def _scale_features(customers: DataFrame) -> tuple[DataFrame, int]:
    log_columns = [log1p(measure) for measure in MEASURES]
    moments = [
        struct(_round_mean(avg(column)), _round_mean(stddev_pop(column)))
        for column in log_columns
    ]
    num_points, *feature_stats = customers.agg(count("*"), *moments).first()
    scaled_features = {
        feature: (column - mean) / stddev if stddev else lit(0.0)
        for feature, column, (mean, stddev) in zip(
            FEATURE_COLUMNS, log_columns, feature_stats
        )
    }
    return customers.withColumns(scaled_features), num_points


def _assign_clusters(
    points: DataFrame, num_points: int, k: int, seed: int
) -> tuple[DataFrame, list[Row]]:
    """Return the points with a cluster ``label``, and the centroids by ascending mean spend."""
    if num_points == 0:
        return points.withColumn("label", lit(0)), []
    vectors = points.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    # MLlib samples initial centroids per partition, so partitioning must depend only on the data.
    num_partitions = max(MIN_TASKS, ceil(num_points / POINTS_PER_TASK))
    training = vectors.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    # The default solver fails when there are fewer customers than clusters.
    kmeans = KMeans(k=k, tol=1e-2, solver="row", predictionCol="label")
    for attempt in range(NUM_RESTARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(training)
        predictions = model.transform(vectors)
        centroids = (
            predictions.groupBy("label")
            .agg(
                avg("monetary").alias("spend"),
                *[
                    _round_mean(avg(feature)).alias(feature)
                    for feature in FEATURE_COLUMNS
                ],
            )
            .collect()
        )
        # A cluster can end up empty; retry unless every distinct point already has its own cluster.
        if (
            len(centroids) == k
            or len(centroids) == points.select(*FEATURE_COLUMNS).distinct().count()
        ):
            break
    return predictions, sorted(centroids, key=lambda centroid: centroid[1:])


def _round_mean(mean: Column) -> Column:
    return F.round(mean, ROUNDING_DIGITS)


def run_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers in the history into four clusters by recency, frequency and spend."""
    return cast_decimals_to_double(
        customer_clusters(load_clean_history(spark, data_dir))
    )
