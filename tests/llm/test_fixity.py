"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, prose, with_conflicting_columns
from tests.support import rows
from tillroll.llm.fixity import (
    RECORDS,
    audit_replica,
    build_merkle_tree,
    build_merkle_trees,
    build_merkle_trees_from_folder,
)
from tillroll.llm.warc import (
    ARCHIVE_SCHEMA,
    BLOCK_BYTES,
    SCAN_CHUNK_BYTES,
    BufferedFileView,
    archive_pages,
    open_stored,
    read_archives,
    serialize_record,
    scan_records,
)

DATE = "2025-01-01T00:00:00Z"
UNCOMPRESSED_RECORDS = [
    serialize_record(n, f"http://a.example/{n}", prose(n, 900), DATE) for n in range(60)
]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def build_trees(spark, files):
    return build_merkle_trees(
        with_conflicting_columns(spark.createDataFrame(files, ARCHIVE_SCHEMA))
    )


def flipped(record):
    return record[:-20] + bytes([record[-20] ^ 1]) + record[-19:]


def test_archived_pages_round_trip(spark):
    large_body = random.Random(0).randbytes(200_000).hex()
    pages = [(1, "http://a.example/é x\r\n", "WARC/1.1\r\n\r\né")]
    pages += [(2, "u", large_body), (3, "v", "a" * 10**6)]
    pages += [(None, None, None)] * 2
    pages_df = with_conflicting_columns(create_df(spark, pages, "pages"))
    files = rows(
        archive_pages(pages_df, datetime(2025, 1, 1, tzinfo=UTC), file_bytes=1000)
    )
    actual = [
        (
            uri,
            gzip.decompress(content[offset : offset + size])
            .split(b"\r\n\r\n", 1)[1][:-4]
            .decode(),
        )
        for _, content in files
        for offset, size, _, uri in scan_records(content)
    ]
    expected = [("", ""), ("", ""), ("http://a.example/%C3%A9%20x%0D%0A", pages[0][2])]
    assert sorted(actual) == expected + [page[1:] for page in pages[1:3]]
    assert len({name for name, _ in files}) == len(files) >= 3


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.integers(0, 9000),
    st.binary(max_size=9),
    st.integers(0, 9),
)
def test_any_edit_changes_merkle_root_and_scan_still_covers_file(
    records, offset, inserted, num_deleted
):
    content = b"".join(records[:4])
    edited = content[:offset] + inserted + content[offset + num_deleted :]
    scanned = list(scan_records(edited))
    assert (
        b"".join(edited[start : start + size] for start, size, *_ in scanned) == edited
    )
    assert sum(record.record_id is not None for record in scanned) >= 2
    assert (
        build_merkle_tree("f", edited)[-1] == build_merkle_tree("f", content)[-1]
    ) == (edited == content)


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzipped"]
)
def test_audit_locates_each_corruption_type(spark, as_if_large, records):
    def get_offset(record_index):
        return sum(map(len, records[:record_index]))

    content = b"".join(records)
    primary = [
        (name, content)
        for name in ("intact", "intact", "flipped", "cut", "gap", "grown")
    ]
    replica = [
        ("intact", content),
        ("flipped", b"".join([*records[:40], flipped(records[40]), *records[41:]])),
        ("cut", content[: get_offset(58) + 9]),
        ("gap", b"".join(records[:58] + records[59:])),
        ("grown", content + b"junk"),
    ]
    primary += [(None, records[0]), ("void", None)]
    findings_df = audit_replica(
        build_trees(spark, primary), build_trees(spark, replica)
    )
    assert rows(
        findings_df.select("file_name", "offset", "finding", "target_uri", "moved_to")
    ) == [
        ("cut", get_offset(58), "changed", "http://a.example/58", None),
        ("cut", get_offset(59), "missing", "http://a.example/59", None),
        ("flipped", get_offset(40), "changed", "http://a.example/40", None),
        ("gap", get_offset(58), "missing", "http://a.example/58", None),
        ("gap", get_offset(59), "moved", "http://a.example/59", get_offset(58)),
        ("grown", get_offset(60), "unexpected", None, None),
        ("void", 0, "missing", None, None),
        (None, 0, "missing", "http://a.example/0", None),
    ]


def test_audit_skips_matching_subtrees(spark):
    primary = build_trees(spark, [("f", b"".join(UNCOMPRESSED_RECORDS))])
    replica = build_trees(
        spark,
        [
            (
                "f",
                b"".join(
                    [*UNCOMPRESSED_RECORDS[:-1], flipped(UNCOMPRESSED_RECORDS[-1])]
                ),
            )
        ],
    )
    # Prune the first range's records. An audit that descended into it would report them missing.
    pruned = replica.filter(f"level != {RECORDS} OR parent > 0")
    assert rows(audit_replica(primary, pruned).select("finding")) == [("changed",)]


def test_identical_directories_and_empty_tables_have_no_findings(spark, tmp_path):
    for dir_name in ("one", "other side"):
        (tmp_path / dir_name / "crawl").mkdir(parents=True)
        (tmp_path / dir_name / "crawl" / "a.warc.gz").write_bytes(
            b"".join(GZIPPED_RECORDS)
        )
    primary, replica = (
        read_archives(spark, str(tmp_path / dir_name))
        for dir_name in ("one", "other side")
    )
    assert rows(replica.select("file_name")) == [("crawl/a.warc.gz",)]
    assert audit_replica(
        build_merkle_trees(primary), build_merkle_trees(replica)
    ).isEmpty()
    assert audit_replica(build_trees(spark, []), build_trees(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzipped"]
)
@pytest.mark.parametrize("gap", range(SCAN_CHUNK_BYTES - 9, SCAN_CHUNK_BYTES + 2))
def test_buffered_read_finds_record_at_chunk_boundary(records, gap):
    content = records[0] + bytes(gap) + b"".join(records[1:])
    buffered_tree = build_merkle_tree(
        "f", BufferedFileView(pa.BufferReader(content), block_bytes=1000)
    )
    assert buffered_tree == build_merkle_tree("f", content)
    assert sum(node.record_id is not None for node in buffered_tree) == len(records)


def test_hashing_large_file_uses_bounded_memory(tmp_path):
    padding_bytes = 20 * BLOCK_BYTES
    with open(tmp_path / "large.warc", "wb") as file:
        file.seek(padding_bytes)
        file.write(UNCOMPRESSED_RECORDS[0])
    tracemalloc.start()
    with open_stored(f"file:{tmp_path}/large.warc") as content:
        nodes = build_merkle_tree("f", content)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [node.offset for node in nodes if node.level == RECORDS] == [
        0,
        padding_bytes,
    ]
    assert peak < 4 * BLOCK_BYTES


def test_hashing_directories_in_place_builds_same_trees_and_detects_corruption(
    spark, tmp_path
):
    records_by_dir = {
        "one": GZIPPED_RECORDS,
        "other side 5%é": [*GZIPPED_RECORDS[:-1], flipped(GZIPPED_RECORDS[-1])],
        "none": [],
    }
    for dir_name, records in records_by_dir.items():
        (tmp_path / dir_name).mkdir()
        if records:
            (tmp_path / dir_name / "a b.warc.gz").write_bytes(b"".join(records))
    primary, replica, empty = (
        build_merkle_trees_from_folder(spark, str(tmp_path / dir_name))
        for dir_name in records_by_dir
    )
    assert rows(primary) == rows(
        build_merkle_trees(read_archives(spark, str(tmp_path / "one")))
    )
    findings_df = audit_replica(primary, replica).select(
        "file_name", "finding", "target_uri"
    )
    assert rows(findings_df) == [("a b.warc.gz", "changed", "http://a.example/59")]
    assert empty.isEmpty()
