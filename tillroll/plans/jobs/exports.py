"""Export raw lines, either as a random sample or in full as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sampling import sample_with_replacement
from tillroll.sources.csv_files import append_csv_lines, read_csv_lines
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.tables import read_history

CHUNK_LINES = 200


def run_sample_with_replacement(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 200 raw lines from the history uniformly, with replacement."""
    return sample_with_replacement(read_history(spark, data_dir), CHUNK_LINES, seed)


def run_csv_chunk_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append the history to the ``chunks`` folder in the feed's CSV format and read it back."""
    folder = resolve_output_folder(spark, output_root, "chunks")
    append_csv_lines(read_history(spark, data_dir), folder)
    return read_csv_lines(spark, folder)
