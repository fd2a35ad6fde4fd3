"""Tests for CSV I/O, working directories and persisted tables."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import LARGE_SCALE_SETTINGS, Line, create_raw_df, rows, write_shop
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.jobs.exports import run_csv_chunk_export
from tillroll.session import overridden
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.csv_files import LOSSLESS_FORMAT, append_csv_lines, read_csv_lines
from tillroll.sources.folders import (
    materialize_with_cleanup,
    materialize,
    publish,
    get_shared_root,
    short_lived_work_tables,
)
from tillroll.sources.line_store import LineStore
from tillroll.sources.schema import CSV_NAMES
from tillroll.sources.tables import read_history
from tillroll.sources.versioned import VersionedTable

HEADER = list(CSV_NAMES.values())


def make_adversarial_lines():
    """Generate random lines from characters that CSV readers and writers often mishandle."""
    rng = random.Random(0)
    characters = '"";, \\a#\t\'é£\x00\x85\xa0\ufeff€😀\r\n'

    def make_random_value():
        return "".join(rng.choices(characters, k=rng.randrange(5)))

    return [Line(*[make_random_value() for _ in HEADER]) for _ in range(1000)] + [
        Line(*[None] * 8)
    ] * 2


def as_exported(value):
    single_line = (value or "").replace("\r", " ").replace("\n", " ")
    return single_line.encode("latin-1", "replace").decode("latin-1") or None


class TestCsv:
    def test_export_is_readable_by_spark_and_python_csv(self, spark, tmp_path):
        lines = make_adversarial_lines()
        expected = rows([tuple(map(as_exported, line)) for line in lines])
        shop = write_shop(tmp_path / "shop", lines)
        assert rows(run_csv_chunk_export(spark, shop, str(tmp_path))) == expected

        (csv_path,) = (tmp_path / "chunks").glob("*.csv")
        with csv_path.open(encoding="latin-1", newline="") as csv_file:
            header, *records = csv.reader(csv_file, delimiter=";")
        assert header == HEADER
        assert (
            rows([tuple(value or None for value in record) for record in records])
            == expected
        )

    def test_sample_data_round_trips_through_export(self, spark, shop_dir):
        expected = [
            tuple(map(as_exported, line))
            for line in rows(read_history(spark, shop_dir))
        ]
        assert rows(run_csv_chunk_export(spark, shop_dir)) == rows(expected)

    def test_lossless_format_preserves_line_breaks_and_unicode(self, spark, tmp_path):
        lines = make_adversarial_lines()
        append_csv_lines(create_raw_df(spark, lines), str(tmp_path), LOSSLESS_FORMAT)
        expected = [tuple(value or None for value in line) for line in lines]
        assert rows(read_csv_lines(spark, str(tmp_path), LOSSLESS_FORMAT)) == rows(
            expected
        )

    def test_append_does_not_modify_existing_files(self, spark, tmp_path):
        append_csv_lines(create_raw_df(spark, [Line("1")]), str(tmp_path))
        original_contents = {path: path.read_bytes() for path in tmp_path.glob("*.csv")}
        append_csv_lines(create_raw_df(spark, [Line("2")]), str(tmp_path))
        assert all(
            path.read_bytes() == content for path, content in original_contents.items()
        )
        assert rows(read_csv_lines(spark, str(tmp_path))) == [Line("1"), Line("2")]

    def test_append_does_not_commit_staged_files_from_aborted_write(
        self, spark, tmp_path
    ):
        staging_dir = tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
        staging_dir.mkdir(parents=True)
        (staging_dir / "part-00000.csv").write_text(
            ";".join(HEADER) + "\n" + ";".join(Line())
        )
        append_csv_lines(create_raw_df(spark, [Line()]), str(tmp_path))
        assert rows(read_csv_lines(spark, str(tmp_path))) == [Line()]

    def test_resolves_export_columns_by_name(self, spark, tmp_path):
        line = Line(description="CAFÉ £ MUG")
        text = (
            ";".join(["Channel", *HEADER[::-1]]) + "\n" + ";".join(["web", *line[::-1]])
        )
        (tmp_path / "export.csv").write_bytes(text.encode("latin-1"))
        assert rows(read_csv_lines(spark, str(tmp_path))) == [line]

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(";".join(HEADER) + "\n" + ";".join(Line()))
        (tmp_path / "b.csv").write_text(
            ";".join(HEADER[::-1]) + "\n" + ";".join(Line()[::-1])
        )
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv_lines(spark, str(tmp_path)).collect()


class TestFolders:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark):
        files = materialize(spark.range(5)).inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in path for path in files
        )

    def test_context_manager_removes_only_work_tables_created_in_scope(self, spark):
        outer_df = materialize(spark.range(5))
        with short_lived_work_tables(spark):
            temp_file = Path(
                materialize(outer_df).inputFiles()[0].removeprefix("file:")
            )
            assert temp_file.exists()
        assert not temp_file.parent.exists() and outer_df.count() == 5

    def test_materialize_with_cleanup_removes_intermediate_tables(self, spark):
        shared_root = Path(get_shared_root(spark))
        paths_before = set(shared_root.iterdir())
        result_df = materialize_with_cleanup(
            spark, lambda n: materialize(materialize(spark.range(n))), 5
        )
        assert (
            len(set(shared_root.iterdir()) - paths_before) == 1
            and result_df.count() == 5
        )

    def test_shared_root_requires_checkpoint_dir_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

    def test_publish_overwrites_existing_data(self, spark, tmp_path):
        publish(spark.range(50), str(tmp_path), "numbers")
        assert rows(publish(spark.range(1), str(tmp_path), "numbers")) == [(0,)]


class TestVersionedTable:
    COLUMNS = "name string, total bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark, str(tmp_path), self.COLUMNS, ["name"], max_changes=2
        )

    def row(self, spark, name, total):
        return spark.sql(
            "SELECT string(:name) AS name, :n AS total", {"name": name, "n": total}
        )

    def test_upserts_keep_latest_row_per_key_across_compaction(
        self, spark, table, tmp_path
    ):
        assert rows(table.read()) == []
        expected = {}
        for version, name in enumerate(["a", None, "a", "b", None, "c"]):
            table.upsert(self.row(spark, name, version), version)
            expected[name] = version
            assert dict(rows(table.read())) == expected
        assert len(list(tmp_path.glob("full-*"))) == 2
        assert rows(table.read(before=2)) == [("a", 0), (None, 1)]

    def test_uncommitted_write_is_ignored_and_can_be_retried(
        self, spark, table, tmp_path
    ):
        table.replace(self.row(spark, "a", 1), 0)
        table.replace(self.row(spark, "a", 2), 1)
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        assert (rows(table.read()), table.next_version()) == ([("a", 1)], 1)
        table.replace(self.row(spark, "a", 3), 1)
        assert rows(table.read()) == [("a", 3)]

    def test_removes_only_superseded_versions_written_by_same_instance(
        self, spark, table, tmp_path
    ):
        VersionedTable(spark, str(tmp_path), self.COLUMNS).replace(
            self.row(spark, "a", 0), 0
        )
        for version in range(1, 6):
            table.replace(self.row(spark, "a", version), version)
        assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [
            0,
            3,
            4,
            5,
        ]
        assert table.superseded() == [f"{tmp_path}/full-0000000000"]


class TestBucketedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = BucketedTable(spark, str(tmp_path), "id long", ["id"])
        table.replace(spark.range(100))
        return table

    def test_replayed_batch_readmits_its_rows_without_duplicates(
        self, spark, table, tmp_path
    ):
        assert rows(table.admit(spark.range(99, 101), 1)) == [(100,)]
        with overridden(spark, LARGE_SCALE_SETTINGS):
            assert rows(table.admit(spark.range(98, 102), 1)) == [(100,), (101,)]
            assert rows(table.admit(spark.range(98, 103), 2)) == [(102,)]
        assert rows(table.read()) == rows(spark.range(103))
        assert len(list(tmp_path.rglob("bucket=*-of-8"))) == len(
            list(tmp_path.rglob("bucket=*"))
        )

    def test_compaction_removes_only_batches_written_by_same_instance(
        self, spark, table, tmp_path
    ):
        initial_files = sorted(tmp_path.rglob("*.parquet"))
        table.append(spark.range(100, 101), 1)
        reopened_table = BucketedTable(
            spark, str(tmp_path), "id long", ["id"], folders_per_fold=2
        )
        for batch_id, id_range in {
            2: (101, 103),
            3: (0, 0),
            4: (103, 104),
            5: (104, 105),
        }.items():
            reopened_table.append(spark.range(*id_range), batch_id)
        assert rows(reopened_table.admit(spark.range(99, 105), 5)) == [(104,)]
        assert rows(reopened_table.read()) == rows(spark.range(105))
        batch_dirs = sorted(path.name for path in tmp_path.glob("batches-*"))
        assert batch_dirs == ["batches-1-1", "batches-1-4", "batches-5-5"]
        assert reopened_table.superseded() == [f"{tmp_path}/batches-1-1"]
        assert sorted(tmp_path.glob("bucket=*/*.parquet")) == initial_files

    def test_uncommitted_batch_is_ignored(self, spark, table, tmp_path):
        (part_file,) = tmp_path.glob("bucket=0-of-8/*.parquet")
        uncommitted_dir = tmp_path / "batches-1-1" / "bucket=0-of-8"
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / part_file.name).write_bytes(part_file.read_bytes())
        assert rows(table.read()) == rows(spark.range(100))

    def test_prunes_unrelated_buckets(self, spark, table, tmp_path):
        (target_bucket,) = {
            Path(path).parent.name for path in table.near(spark.range(1)).inputFiles()
        }
        for path in tmp_path.glob("*/*.parquet"):
            if path.parent.name != target_bucket:
                path.write_text("made unreadable for this test")
        assert rows(table.admit(spark.range(1), 1)) == []


class TestLineStore:
    MARCH, UNDATED = Line(), Line(invoice_date=None, country=None)
    MAY = Line(invoice_date="31/05/2024 23:59")

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = LineStore(spark, str(tmp_path))
        store.replace(
            clean_lines(create_raw_df(spark, [self.MARCH, self.MAY, self.UNDATED]))
        )
        return store

    def test_unseen_prunes_unrelated_month_partitions(self, spark, store, tmp_path):
        for path in tmp_path.glob("year=2024/month=5/*.parquet"):
            path.write_text("made unreadable for this test")
        incoming_df = clean_lines(
            create_raw_df(spark, [self.MARCH, self.UNDATED, Line("new")])
        )
        assert rows(store.unseen(incoming_df).select("invoice_no")) == [("new",)]

    def test_unseen_handles_input_too_large_to_broadcast(
        self, spark, store, as_if_large
    ):
        incoming_df = clean_lines(
            create_raw_df(spark, [self.MAY, self.UNDATED, Line("new")])
        )
        assert rows(store.unseen(incoming_df).select("invoice_no")) == [("new",)]

    def test_replace_drops_other_partitions_even_in_dynamic_overwrite_mode(
        self, spark, store
    ):
        with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            store.replace(clean_lines(create_raw_df(spark, [self.MAY])))
        assert rows(store.read().select("year", "month")) == [(2024, 5)]
