"""As-of join: match each row to the latest event for its key at or before the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct

from tillroll.operators.lookup import Lookup


def join_as_of(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``match``, a struct of the matching event's timestamp and payload, or null if unmatched.

    Timestamp ties resolve to the greatest event, compared column by column with nulls lowest.
    Null keys and timestamps never match. ``df`` is read several times, so materialize it first.

    To avoid a many-to-many join, rows and events are aggregated into a timeline with one entry per
    key and timestamp, and the latest event is forward-filled. A key's window partition is therefore
    bounded by its number of distinct timestamps, regardless of its row count.
    """
    query_times = df.select(*keys, time_col).dropna()
    key_lookup = Lookup(query_times.select(*keys).distinct(), keys)
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    candidates = events.filter(col(time_col).isNotNull())
    if key_lookup.is_small:
        # Events for other keys cannot match, but prefiltering only pays off without a shuffle.
        candidates = key_lookup.matching(candidates)
    timeline = (
        candidates.select(
            *keys, time_col, struct(time_col, *payload_cols).alias("event")
        )
        .unionByName(
            query_times.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys, time_col)
        .agg(F.max("event").alias("event"), F.max("asked").alias("asked"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.withColumn("match", last("event", ignorenulls=True).over(window))
        .filter("asked")
        .select(*keys, time_col, "match")
    )
    return Lookup(matches, [*keys, time_col]).attach(df, "left")
