"""Tests for the star schema and the feed archive across loads, reruns and failures."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    FEED_FIELDS,
    FEED_START,
    Line,
    create_arrow_table,
    make_edge_case_feed,
    rows,
)
from tillroll.plans.maintenance.compaction import FeedArchive, run_compact_feed_files

DATED_LINES_SQL = """
-- uses: merge_feed_into_history
SELECT
    * EXCLUDE (origin), year(invoice_date) AS year, month(invoice_date) AS month,
    dayname(invoice_date) AS weekday
FROM merge_feed_into_history
"""


class TestCompaction:
    def chunks(self, spark, chunk_ids, day=0, lines=1):
        rng = random.Random(day)
        arrival_time = FEED_START + timedelta(day)
        feed_rows = [
            (n, arrival_time, *Line(rng.randbytes(40).hex()))
            for n in chunk_ids
            for _ in range(lines)
        ]
        return spark.createDataFrame(create_arrow_table(feed_rows, FEED_FIELDS))

    def files(self, archive):
        return rows(
            archive.read().groupBy("arrival_day", "stored_file", "stored_bytes").count()
        )

    def test_preserves_all_lines_and_is_idempotent(self, spark, awkward_dir, tmp_path):
        stored_rows = rows(run_compact_feed_files(spark, awkward_dir, str(tmp_path)))
        expected = [(*line, line[1].date()) for line in make_edge_case_feed()]
        assert [row[:11] for row in stored_rows] == rows(expected)
        assert (
            len({row[10:] for row in stored_rows})
            == len(list(tmp_path.rglob("*.parquet")))
            == 2
        )
        assert (
            rows(run_compact_feed_files(spark, awkward_dir, str(tmp_path)))
            == stored_rows
        )

    def test_compacted_files_are_close_to_target_size(self, spark, tmp_path):
        archive = FeedArchive(spark, str(tmp_path))
        target_bytes = 30_000
        archive.store(self.chunks(spark, range(150), lines=8))
        archive.compact(target_bytes)
        sizes = [size for _, _, size, _ in self.files(archive)]
        assert (
            1 < len(sizes) <= 1 + 4 * sum(sizes) / target_bytes
            and max(sizes) <= 2 * target_bytes
        )

    def test_compacts_late_chunk_after_incomplete_write(
        self, spark, tmp_path, monkeypatch
    ):
        archive = FeedArchive(spark, str(tmp_path))
        archive.store(self.chunks(spark, [1, 2]).union(self.chunks(spark, [3], day=1)))
        archive.compact()
        unaffected_file = self.files(archive)[1]
        archive.store(self.chunks(spark, [2, 4]))
        original_write = archive._write
        monkeypatch.setattr(
            archive,
            "_write",
            lambda lines, *args: original_write(lines.limit(2), *args),
        )
        with pytest.raises(RuntimeError, match="its 3 lines"):
            archive.compact()
        assert archive.read().count() == 4

        reopened_archive = FeedArchive(spark, str(tmp_path))
        reopened_archive.compact()
        compacted_file, other_file = self.files(reopened_archive)
        assert (compacted_file[-1], other_file, len(reopened_archive.superseded())) == (
            3,
            unaffected_file,
            3,
        )
