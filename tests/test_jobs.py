"""Test the batch job, the main job, table maintenance and the CLI."""

import pytest

from tests.support import Line, assert_same_result, query_shop, create_raw_df, rows
from tillroll.catalog import load_sql_statement
from tillroll.cli import build_parser
from tillroll.plans.jobs.batch import compute_control_totals
from tillroll.plans.jobs.shop import run_shop_job
from tillroll.plans.maintenance.history import (
    run_merge_feed_into_history,
    run_refresh_monthly_revenue,
)
from tillroll.sources.csv_files import LOSSLESS_FORMAT, append_csv_lines
from tillroll.sources.line_store import LineStore
from tillroll.sources.tables import read_feed, read_history
from tillroll.streaming.running import DRAIN_TRIGGER

OUTPUT_FOLDERS = {
    "monthly_revenue": "monthly_revenue",
    "top_products": "top_products_by_revenue",
    "top_products_by_country": "top_products_by_country",
    "rfm_segments": "rfm_segments",
    "revenue_by_country": "revenue_by_country",
}
RETURNED_REPORTS = [
    "global_kpis",
    "revenue_by_weekday",
    "top_products_by_quantity",
    "top_customers",
    "rfm_segment_summary",
]


def list_entry_names(folder):
    return {path.name for path in folder.iterdir()}


class TestShopJob:
    @pytest.fixture
    def run(self, spark, awkward_dir, tmp_path_factory, tmp_path):
        export_dir, watch_dir = (
            str(tmp_path_factory.mktemp(name)) for name in ("export", "watched")
        )
        append_csv_lines(read_history(spark, awkward_dir), export_dir, LOSSLESS_FORMAT)
        append_csv_lines(read_feed(spark, awkward_dir), watch_dir, LOSSLESS_FORMAT)
        return lambda **options: run_shop_job(
            spark,
            export_dir,
            watch_dir,
            str(tmp_path),
            pace=DRAIN_TRIGGER,
            csv_format=LOSSLESS_FORMAT,
            **options,
        )

    def test_full_run_then_analysis_only_rerun(self, spark, run, awkward_dir, tmp_path):
        def assert_matches_sql(df, name):
            assert_same_result(df, query_shop(awkward_dir, load_sql_statement(name)))

        outputs_before_stream = []
        full_run = run(
            on_batch_done=lambda _: outputs_before_stream.extend(
                list_entry_names(tmp_path)
            )
        )
        assert sorted(outputs_before_stream) == sorted(OUTPUT_FOLDERS)
        assert spark.streams.active == []
        for folder, name in OUTPUT_FOLDERS.items():
            assert_matches_sql(spark.read.parquet(str(tmp_path / folder)), name)
        for name in RETURNED_REPORTS:
            assert_matches_sql(full_run.batch.reports[name], name)
        assert_matches_sql(full_run.batch.charts, "chart_feeds")
        assert_matches_sql(full_run.live_totals, "stream_revenue_by_country")

        totals = rows(compute_control_totals(full_run.batch.published))
        batch_rows = rows(full_run.countries().filter("stage = 'batch'"))
        rerun = run(analysis_only=True, charts=False)
        assert rerun.batch.charts is None
        assert rows(compute_control_totals(rerun.batch.published)) == totals
        assert rows(rerun.countries()) == batch_rows

    def test_streaming_only(self, run, tmp_path):
        assert {
            row.stage for row in run(streaming_only=True).countries().collect()
        } == {"stream"}
        assert list_entry_names(tmp_path) == {"live_revenue_by_country"}

    def test_modes_are_mutually_exclusive(self, spark, tmp_path):
        with pytest.raises(ValueError, match="exclude each other"):
            run_shop_job(
                spark, "a", "b", str(tmp_path), analysis_only=True, streaming_only=True
            )


class TestTableMaintenance:
    @pytest.fixture
    def run_with_a_stop(self, spark, awkward_dir, tmp_path, monkeypatch):
        """Run a job that fails after a partial append, then retry it."""
        original_append = LineStore.append

        def fail_after_partial_append(store, lines):
            original_append(store, lines.filter("quantity = 1"))
            raise OSError("power cut")

        def fail_and_retry(job):
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="power cut"
            ):
                patch.setattr(LineStore, "append", fail_after_partial_append)
                job(spark, awkward_dir, str(tmp_path))
            return job(spark, awkward_dir, str(tmp_path))

        return fail_and_retry

    def test_merge_is_resumable_and_idempotent(
        self, spark, awkward_dir, tmp_path, run_with_a_stop
    ):
        expected = query_shop(
            awkward_dir, load_sql_statement("merge_feed_into_history")
        )
        assert_same_result(run_with_a_stop(run_merge_feed_into_history), expected)
        files = set(tmp_path.rglob("*.parquet"))
        assert_same_result(
            run_merge_feed_into_history(spark, awkward_dir, str(tmp_path)), expected
        )
        assert set(tmp_path.rglob("*.parquet")) == files

    def test_refresh_is_resumable_and_idempotent(
        self, spark, awkward_dir, tmp_path, run_with_a_stop
    ):
        expected = query_shop(
            awkward_dir, load_sql_statement("refresh_monthly_revenue")
        )
        expected_metrics = expected.drop_columns("row_status")
        assert_same_result(
            run_with_a_stop(run_refresh_monthly_revenue).drop("row_status"),
            expected_metrics,
        )
        rerun_df = run_refresh_monthly_revenue(spark, awkward_dir, str(tmp_path))
        assert_same_result(
            rerun_df.filter("row_status = 'unchanged'").drop("row_status"),
            expected_metrics,
        )


class TestCommandLine:
    @pytest.fixture
    def call(self, spark, capsys):
        def run_cli(command_line):
            args = build_parser().parse_args(command_line.split())
            args.command(spark, args)
            return capsys.readouterr().out

        return run_cli

    @pytest.fixture
    def export(self, spark, tmp_path):
        lines = [
            Line(str(number), quantity="200", country="Côte") for number in range(4)
        ]
        append_csv_lines(create_raw_df(spark, lines), str(tmp_path / "export"))
        return tmp_path / "export"

    def test_run_prints_schema_reports_and_live_totals(self, call, export, tmp_path):
        path_args = f"--export {export} --watch {export} --output {tmp_path}/out"
        stdout = call(f"run {path_args} --drain --save-charts")
        assert "chart_feeds" in list_entry_names(tmp_path / "out")
        assert "|-- quantity: integer" in stdout and "|-- total_price: double" in stdout
        assert "£2,000.00" in stdout
        assert "|Côte|2000.0|4|" in stdout.partition("live_revenue_by_country")[
            2
        ].replace(" ", "")

    def test_rows_option_limits_output(self, call, awkward_dir):
        stdout = call(f"report order_totals --tables {awkward_dir} --rows 3")
        assert sum(line.startswith("|") for line in stdout.splitlines()) == 1 + 3

    def test_ingests_folder(self, call, export, tmp_path):
        stdout = call(f"ingest --deliveries {export} --output {tmp_path}/out")
        assert "|2024|3|4|4|1|2000.00|" in stdout.replace(" ", "")

    def test_report_is_printed_and_saved(self, spark, call, awkward_dir, tmp_path):
        stdout = call(
            f"report cleaning_funnel --tables {awkward_dir} --output {tmp_path}"
        )
        assert "raw_lines" in stdout
        assert spark.read.parquet(f"{tmp_path}/cleaning_funnel").count() == 1

    def test_rejects_conflicting_modes(self, call):
        with pytest.raises(SystemExit):
            call("run --output out --analysis-only --streaming-only")
