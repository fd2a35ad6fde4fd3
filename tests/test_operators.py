"""Test distributed operators against brute-force results on data with hot keys, ties and nulls."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc_nulls_last,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    var_pop,
    xxhash64,
)

from tests.support import rows
from tillroll.operators.as_of import join_as_of
from tillroll.operators.components import find_connected_components
from tillroll.operators.deviations import with_z_scores
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import (
    compute_exact_percentiles,
    ntile,
    with_row_number,
    with_running_totals,
)
from tillroll.operators.sampling import (
    draw_independent_samples,
    poisson_weight,
    sample_with_replacement,
)
from tillroll.operators.top import get_top_n_with_ties, get_top_n
from tillroll.session import overridden
from tillroll.sources.folders import materialize


def create_df(spark, columns, data):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*data))), names=columns.split())
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def measured(spark):
    """Return a skewed DataFrame with one hot key, a null key and many tied values."""
    rng = random.Random(0)
    groups = ["hot"] * 12 + [None, "a", "b"]
    values = [None, 1, 2, 2, 2, 3, 50]
    data = [(n, rng.choice(groups), rng.choice(values)) for n in range(400)] + [
        (400, "alone", 7)
    ]
    return create_df(spark, "id team value", data)


@pytest.mark.usefixtures("as_if_large")
class TestOrdering:
    @pytest.mark.parametrize("within", [[], ["team"]])
    def test_row_number_and_ntile_match_window_functions(self, measured, within):
        order_by = [desc_nulls_last("value"), "id"]
        window = Window.partitionBy(*within).orderBy(*order_by)
        expected_df = measured.select(
            "id", row_number().over(window), F.ntile(4).over(window)
        )
        numbered_df = with_row_number(measured, order_by, within)
        assert rows(numbered_df.select("id", "pos", ntile(4))) == rows(expected_df)

    @pytest.mark.parametrize("tiles", [1, 4, 10])
    def test_ntile_matches_window_function_across_group_sizes(self, spark, tiles):
        positions = [(size, pos) for size in range(1, 45) for pos in range(1, size + 1)]
        expected_col = F.ntile(tiles).over(
            Window.partitionBy("group_size").orderBy("pos")
        )
        comparison_df = create_df(spark, "group_size pos", positions).select(
            ntile(tiles), expected_col
        )
        assert all(actual == expected for actual, expected in comparison_df.collect())

    def test_running_totals_match_window_functions(self, measured):
        team_window = Window.partitionBy("team")
        running_total = F.sum("id").over(team_window.orderBy("value", "id"))
        actual_df = with_running_totals(measured, ["id"], ["value", "id"], ["team"])
        assert rows(actual_df) == rows(
            measured.select("*", running_total, F.sum("id").over(team_window))
        )

    def test_percentiles_use_nearest_rank(self, measured):
        non_null_df = measured.dropna(subset="value")
        percentiles = [1, 50, 99, 100]
        expected = [
            (
                team,
                len(values),
                *[sorted(values)[-(-p * len(values) // 100) - 1] for p in percentiles],
            )
            for team, values in non_null_df.groupBy("team")
            .agg(collect_list("value"))
            .collect()
        ]
        assert rows(
            compute_exact_percentiles(non_null_df, "value", percentiles, ["team"])
        ) == rows(expected)


def test_top_n_breaks_ties_by_key_and_top_n_with_ties_keeps_them(spark):
    scores_df = create_df(
        spark, "team name score", [(0, "b", 5), (0, None, 5), (0, "a", 5), (0, "c", 9)]
    )
    assert rows(get_top_n(scores_df, 2, "score", ["name"])) == rows(
        [(0, "c", 9, 1), (0, None, 5, 2)]
    )
    assert rows(
        get_top_n_with_ties(scores_df, 2, "score", ["team"]).select("rank")
    ) == [(1,), (2,), (2,), (2,)]


class TestLookup:
    @pytest.fixture
    def labels(self, spark):
        return create_df(
            spark, "team label", [("hot", 1), (None, 2), ("a", 3), ("unused", 4)]
        )

    def check_joins(self, lookup, df):
        label_by_team = dict(lookup.table.collect())
        expected = [(*row, label_by_team.get(row.team)) for row in df.collect()]
        assert rows(lookup.attach(df, "left")) == rows(expected)
        assert rows(lookup.attach(df)) == rows([row for row in expected if row[-1]])
        assert rows(lookup.matching(df)) == rows(
            [row[:-1] for row in expected if row[-1]]
        )

    def test_small_table_is_broadcast(self, labels, measured):
        lookup = Lookup(labels, ["team"])
        assert lookup.is_small and lookup.row_count == 4
        self.check_joins(lookup, measured)

    def test_large_table_join_spreads_hot_key_across_partitions(
        self, labels, measured, as_if_large
    ):
        lookup = Lookup(labels, ["team"])
        assert not lookup.is_small
        self.check_joins(lookup, measured)
        assert max_partition_share(lookup.attach(measured)) < 0.6

    def test_spreads_duplicate_rows_across_partitions(self, spark, labels, as_if_large):
        duplicates_df = materialize(
            spark.range(3000, numPartitions=12).select(lit("hot").alias("team"))
        )
        with overridden(spark, {"spark.sql.files.minPartitionNum": "12"}):
            assert (
                max_partition_share(Lookup(labels, ["team"]).attach(duplicates_df))
                < 0.6
            )

    def test_broadcast_check_uses_uncompressed_size(self, spark):
        compressible_df = spark.range(10_000).withColumn(
            "text", repeat(lit("x"), 9_000)
        )
        assert not Lookup(compressible_df, ["id"]).is_small


def test_as_of_join_matches_latest_event_and_breaks_ties_by_greatest_value(
    spark, as_if_large
):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", None]
    times = [None, *range(30)]
    tags = [None, "x", "y"]
    events = [
        (rng.choice(keys), rng.choice(times), rng.choice(tags)) for _ in range(90)
    ]
    queries = [(rng.choice([*keys, "new"]), rng.choice(times)) for _ in range(200)]

    def find_match(key, query_time):
        candidates = [
            (event_time, tag)
            for event_key, event_time, tag in events
            if None not in (key, query_time, event_time)
            and event_key == key
            and event_time <= query_time
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or ""),
            default=(None, None),
        )

    queries_df = create_df(spark, "key at", queries)
    events_df = create_df(spark, "key at tag", events)
    joined_df = join_as_of(queries_df, events_df, ["key"], "at")
    actual_df = joined_df.select(
        "key", "at", col("match.at").alias("matched_at"), "match.tag"
    )
    assert rows(actual_df) == rows([(*query, *find_match(*query)) for query in queries])


class TestComponents:
    def check(self, spark, edges):
        components = {}
        for src, dst in edges:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
        expected = [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ]
        assert rows(find_connected_components(create_df(spark, "a b", edges))) == rows(
            expected
        )

    @settings(max_examples=5, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=8, max_size=30
        )
    )
    def test_any_graph(self, spark, edges):
        self.check(spark, edges)

    def test_long_chains_and_hubs_across_many_batches(self, spark):
        shuffled = random.Random(2).sample(range(100, 140), 40)
        chains = [*zip(range(40), range(1, 40)), *zip(shuffled, shuffled[1:])]
        with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
            self.check(spark, chains + [(999, spoke) for spoke in range(200, 260)])


class TestSampling:
    def test_sample_follows_row_distribution_regardless_of_partitioning(self, spark):
        names = ["hot"] * 1500 + [None] * 500 + [str(number) for number in range(1000)]
        df = create_df(spark, "name", zip(names))
        sample = rows(sample_with_replacement(df, 2000, seed=5))
        assert [number for number, _ in sample] == list(range(1, 2001))
        name_counts = Counter(name for _, name in sample)
        assert set(name_counts) <= set(names)
        assert name_counts.pop("hot") == pytest.approx(1000, abs=100)
        assert name_counts.pop(None) == pytest.approx(333, abs=70)
        assert 1 < max(name_counts.values()) < 10
        assert sample == rows(sample_with_replacement(df.repartition(5), 2000, seed=5))
        assert sample != rows(sample_with_replacement(df, 2000, seed=6))

    def test_sample_size_is_capped_at_row_count(self, spark):
        assert sample_with_replacement(spark.range(3), 200, seed=0).count() == 3

    def test_independent_samples_differ_and_are_complete(self, spark):
        sampled_rows = rows(
            draw_independent_samples(spark.range(30), samples=2, draws=200, seed=0)
        )
        assert [row[:2] for row in sampled_rows] == [
            (sample, draw) for sample in (1, 2) for draw in range(1, 31)
        ]
        assert [row[2] for row in sampled_rows[:30]] != [
            row[2] for row in sampled_rows[30:]
        ]

    def test_poisson_weights_have_unit_mean_and_variance(self, spark):
        weights_df = spark.range(200_000).select(
            poisson_weight(xxhash64("id")).alias("weight")
        )
        moments = weights_df.agg(avg("weight"), var_pop("weight")).first()
        assert tuple(moments) == pytest.approx((1, 1), abs=0.02)


def test_z_score_baseline_excludes_current_row(spark):
    inliers = [(f"team {n % 20}", 10.0 + n % 3) for n in range(200)]
    df = create_df(spark, "team value", [*inliers, ("team 0", 30.0), ("alone", 11.0)])
    scored_rows = with_z_scores(df, "team", ["value"]).collect()
    assert [(row.value, row.peers) for row in scored_rows if abs(row.value_z) > 3] == [
        (30.0, 10)
    ]
    assert [row.peers for row in scored_rows if row.team == "alone"] == [0]
