"""Invoice line validation and cleaning rules for batch and streaming jobs.

=========================  =====  ======
Rule                       Batch  Stream
=========================  =====  ======
exclude cancellations      yes    no
customer and description   yes    no
country                    no     yes
quantity and price > 0     yes    yes
deduplicate lines          yes    no
amount rounded per line    yes    no
=========================  =====  ======
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, some, struct

from tillroll.functions.choices import first_match
from tillroll.functions.money import (
    cast_decimals_to_double,
    line_amount,
    round_to_cents,
)
from tillroll.functions.parsing import (
    CANCELLATION_PREFIX,
    PARSERS,
    empty_to_null,
    is_cancellation,
)
from tillroll.operators.grouping import aggregate_by_key
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import read_history


def parse_lines(raw: DataFrame, dates: bool = True) -> DataFrame:
    """Parse raw lines into typed columns, keeping all rows; ``dates=False`` skips date parsing."""
    parsed_cols = tuple(name for name in PARSERS if dates or name != "invoice_date")
    string_cols = [name for name in LINE_COLUMNS if name not in parsed_cols]
    return (
        raw.select(
            *[name for name in raw.columns if name not in parsed_cols],
            _parse_once(parsed_cols)
        )
        .withColumns({name: empty_to_null(col(name)) for name in string_cols})
        .select(*raw.columns)
    )


@cache
def _parse_once(fields: tuple[str, ...]) -> Column:
    """Parse ``fields`` in a generator, as Catalyst would inline a projection into every filter."""
    parsed_struct = struct(*[PARSERS[name](col(name)).alias(name) for name in fields])
    return inline(array(parsed_struct))


def is_complete() -> Column:
    """Check that a raw or parsed line has a customer ID and a description."""
    return (col("customer_id") != "") & (col("description") != "")


def is_positive() -> Column:
    """Check that a parsed line has a positive quantity and unit price."""
    return (col("quantity") > 0) & (col("unit_price") > 0)


def rejection_reason(quantity: Column, unit_price: Column) -> Column:
    """Return the first failed batch rule given the parsed quantity and price, or null if valid."""
    rules = {
        "cancelled": ~is_cancellation(col("invoice_no")),
        "no_customer": col("customer_id") != "",
        "no_description": col("description") != "",
        "bad_quantity": quantity > 0,
        "bad_price": unit_price > 0,
    }
    return first_match(
        (~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    )


def with_total_price(lines: DataFrame) -> DataFrame:
    """Add ``total_price``, the rounded line amount used by all batch reports."""
    return lines.withColumn("total_price", round_to_cents(line_amount()))


def get_accepted_lines(raw: DataFrame, dates: bool = True) -> DataFrame:
    """Return the parsed lines that pass the batch filters, including duplicates.

    Reports that are unaffected by duplicates start here to avoid the wide shuffle needed for
    deduplication.
    """
    purchases = raw.filter(~is_cancellation(col("invoice_no")) & is_complete())
    return parse_lines(purchases, dates).filter(is_positive())


def aggregate_by_invoice(
    lines: DataFrame,
    raw: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate_by_key`` on invoice number to ``lines`` derived from ``raw``."""
    invoice_keys = raw.select(empty_to_null(col("invoice_no")).alias("invoice_no"))
    return aggregate_by_key(lines, "invoice_no", aggregate, invoice_keys, range_cols)


def clean_lines(
    raw: DataFrame,
    by_date: bool = False,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the deduplicated accepted lines with their ``total_price``.

    Lines are compared after parsing, so the prices ``2,5`` and ``2.50`` are equal. A missing
    invoice number, stock code, date or country doesn't reject a line. ``by_date`` range-partitions
    by date at the cost of an extra scan, so the result can be written without another shuffle.

    ``then`` aggregates the clean lines within each invoice. Passing it here runs it in the cleaning
    stage; if it is applied to the result instead, one skewed invoice forces another full shuffle.
    """

    def deduplicate_and_aggregate(lines: DataFrame) -> DataFrame:
        deduplicated = with_total_price(lines.distinct())
        return then(deduplicated) if then else deduplicated

    accepted = get_accepted_lines(raw.select(*LINE_COLUMNS))
    range_cols = ["invoice_date"] if by_date else []
    return aggregate_by_invoice(accepted, raw, deduplicate_and_aggregate, range_cols)


def deduplicate_with_counts(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Deduplicate ``lines`` parsed from ``raw``, with each line's row count in ``copies``."""
    copies = count("*").alias("copies")
    return aggregate_by_invoice(
        lines, raw, lambda df: df.groupBy(*LINE_COLUMNS).agg(copies)
    )


def clean_history_and_feed(raw_history: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Union and clean both tables, adding ``in_history`` and the earliest feed ``arrived_at``."""
    history = raw_history.select(*LINE_COLUMNS, lit(True).alias("in_history"))
    feed = raw_feed.select(*LINE_COLUMNS, lit(False).alias("in_history"), "arrived_at")
    raw = history.unionByName(feed, allowMissingColumns=True)

    def merge_duplicates(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*LINE_COLUMNS).agg(
            some("in_history").alias("in_history"),
            F.min("arrived_at").alias("arrived_at"),
        )

    return with_total_price(
        aggregate_by_invoice(get_accepted_lines(raw), raw, merge_duplicates)
    )


def get_cancelled_lines(raw: DataFrame) -> DataFrame:
    """Return the distinct valid cancellation lines, with the absolute quantity in ``units``."""
    cancellations = raw.filter(
        col("invoice_no").startswith(CANCELLATION_PREFIX) & is_complete()
    )
    return (
        parse_lines(cancellations.select(*LINE_COLUMNS))
        .filter((col("quantity") != 0) & (col("unit_price") > 0))
        .dropDuplicates()
        .withColumn("units", F.abs(col("quantity").cast("long")))
    )


def is_valid_for_streaming() -> Column:
    """Check that a parsed line passes the looser streaming validation rules."""
    return coalesce(col("country").isNotNull() & is_positive(), lit(False))


def stream_counted_lines(raw: DataFrame, dates: bool = False) -> DataFrame:
    """Return the parsed lines that pass the streaming rules, with their unrounded ``amount``."""
    return (
        parse_lines(raw, dates)
        .filter(is_valid_for_streaming())
        .withColumn("amount", line_amount())
    )


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Keep the lines with a valid invoice date."""
    return lines.filter(col("invoice_date").isNotNull())


def drop_missing_stock_codes(lines: DataFrame) -> DataFrame:
    """Drop the lines with a null stock code."""
    return lines.filter(col("stock_code").isNotNull())


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the history table, the input to most reports."""
    return clean_lines(read_history(spark, data_dir))


def run_parse_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every history line and add its cancellation flag and amount."""
    parsed = parse_lines(read_history(spark, data_dir))
    flagged = parsed.withColumn("is_cancelled", is_cancellation(col("invoice_no")))
    return cast_decimals_to_double(with_total_price(flagged))
