"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    create_df,
    brute_force_near_duplicate_groups,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from tillroll.llm.simhash import (
    deduplicate_by_group,
    group_near_duplicates,
    find_near_duplicate_pairs,
    run_simhash_groups,
)
from tillroll.operators.lookup import BROADCAST_SETTING
from tillroll.session import overridden


def min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_groups_match_brute_force(spark, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(group), len(group))
        for group in brute_force_near_duplicate_groups(read_rows(corpus, "documents"))
        for doc_id, fingerprint in group
    ]
    assert rows(run_simhash_groups(spark, corpus)) == rows(expected)


@pytest.mark.parametrize(("distance", "segments"), [(1, 16), (2, 32), (2, 4), (3, 8)])
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    fingerprints = set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 15, 16, 31, 32, 47, 61, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add(
                (base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert (
        rows(find_near_duplicate_pairs(fingerprints_df, distance, segments)) == expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_large):
    docs_df = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    deduplicated_df = deduplicate_by_group(docs_df, group_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (min_doc_id(group), "mine")
        for group in brute_force_near_duplicate_groups(make_edge_case_documents())
    ]
    assert rows(deduplicated_df.select("doc_id", "root")) == rows(expected)


def test_pair_search_does_not_broadcast_small_input(spark):
    fingerprints_df = spark.range(1_000).toDF("fingerprint")
    assert "Broadcast" not in get_physical_plan(
        find_near_duplicate_pairs(fingerprints_df)
    )


def test_duplicate_lookup_tables_share_one_broadcast_limit(spark):
    docs_df = create_df(
        spark, [(doc_id, f"text number {doc_id // 2}") for doc_id in range(200)]
    )
    single_broadcast_conf = {
        BROADCAST_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, single_broadcast_conf):
        deduplicated_df = deduplicate_by_group(docs_df, group_near_duplicates(docs_df))
        assert "Broadcast" not in get_physical_plan(deduplicated_df)
        assert rows(deduplicated_df.select("doc_id")) == [
            (doc_id,) for doc_id in range(0, 200, 2)
        ]
