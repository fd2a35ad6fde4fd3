"""Propose repairs for lines that cleaning would drop, or keep without a date or a country.

Repairs are conservative. A field is only normalized if its text is unambiguous, or filled from its
stock code's most frequent description or from other lines of its invoice. Invoice numbers get
reused, so an invoice only supplies values if its lines agree on day, customer and country.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    greatest,
    lit,
    min_by,
    regexp_replace,
    some,
    struct,
    substring_index,
    trim,
    when,
)

from tillroll.functions.choices import first_match
from tillroll.functions.parsing import PARSERS, empty_to_null
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import rejection_reason
from tillroll.sources.folders import materialize
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import read_history

# Regex patterns and replacements, applied in order to fields that fail to parse.
NORMALIZATION_RULES = {
    "quantity": [
        (r"^ *([+-]?\d+) *pcs *\z", "$1"),  # 6 pcs
    ],
    "unit_price": [
        (r"^ *£", ""),  # £2,40
        (r"^(-?\d{1,3})\.(\d{3},\d+)\z", "$1$2"),  # 1.180,00
    ],
    "invoice_date": [
        (r"^(\d{4})-(\d\d)-(\d\d)", "$3/$2/$1"),  # 2024-03-07 10:02
        (r"^(\d)/", "0$1/"),  # 7/03/2024 10:02
        (r"^(\d\d)/(\d)/", "$1/0$2/"),  # 07/3/2024 10:02
        (r"( \d\d:\d\d):\d\d\z", "$1"),  # 07/03/2024 10:02:59
        (r"^(\d\d/\d\d/\d{4})\z", "$1 00:00"),  # 07/03/2024
    ],
}
INVOICE_FIELDS = ["invoice_date", "customer_id", "country"]
REPAIRABLE_COLUMNS = [
    name for name in LINE_COLUMNS if name not in ("invoice_no", "stock_code")
]


def repair_lines(raw: DataFrame) -> DataFrame:
    """Return the distinct repairable raw lines, with repairs applied and a ``copies`` count.

    ``repaired`` lists the changed fields, and the ``original_`` columns hold the raw values.
    Unrepairable fields are left unchanged. ``action`` indicates how to handle each line:

    * ``add``: it was rejected but now passes validation, so it can be re-ingested;
    * ``replace``: a malformed version is already accepted and must be removed if this is stored;
    * ``none``: it still fails validation.
    """
    malformed = materialize(
        raw.filter(
            greatest(*[_nullify_invalid(name).isNull() for name in REPAIRABLE_COLUMNS])
        )
        .groupBy(*LINE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    enriched = _build_description_lookup(raw).attach(
        _build_invoice_lookup(raw).attach(malformed, "left"), "left"
    )
    repairs = {name: _repair_field(name) for name in REPAIRABLE_COLUMNS}
    changed_fields = concat_ws(
        ", ", *[when(value.isNotNull(), name) for name, value in repairs.items()]
    )
    original_cols = {f"original_{name}": F.col(name) for name in REPAIRABLE_COLUMNS}
    # Two malformed lines can be duplicates once repaired. If either is accepted, add neither.
    duplicate_window = Window.partitionBy(
        *[_parse_field(name) for name in LINE_COLUMNS]
    )
    actions = [
        (F.max("counted").over(duplicate_window), "replace"),
        (_is_accepted(), "add"),
    ]
    return (
        enriched.withColumns(
            {**original_cols, "repaired": changed_fields, "counted": _is_accepted()}
        )
        .withColumns({name: coalesce(value, name) for name, value in repairs.items()})
        .filter(F.col("repaired") != "")
        .withColumn("action", first_match(actions, "none"))
        .select(*LINE_COLUMNS, "copies", "repaired", "action", *original_cols)
    )


def _parse_field(name: str) -> Column:
    return PARSERS.get(name, empty_to_null)(F.col(name))


def _is_accepted() -> Column:
    return rejection_reason(
        _parse_field("quantity"), _parse_field("unit_price")
    ).isNull()


def _nullify_invalid(name: str, text: Column | None = None) -> Column:
    """Return the text of field ``name``, or null if it is missing or fails to parse."""
    text = F.col(name) if text is None else text
    return when(PARSERS.get(name, empty_to_null)(text).isNotNull(), text)


def _normalize_field(name: str) -> Column:
    """Normalize a field to the export format, returning null if it still fails to parse."""
    text = F.col(name)
    for pattern, replacement in NORMALIZATION_RULES[name]:
        text = regexp_replace(text, pattern, replacement)
    return _nullify_invalid(name, text)


def _repair_field(name: str) -> Column:
    """Return a field's repaired text, or null if it is already valid or cannot be repaired."""
    candidates = [_normalize_field(name)] if name in NORMALIZATION_RULES else []
    if name in (*INVOICE_FIELDS, "description"):
        candidates.append(F.col(f"hinted_{name}"))
    return when(_nullify_invalid(name).isNull(), coalesce(*candidates))


def _build_invoice_lookup(raw: DataFrame) -> Lookup:
    """Map invoices with nulls and no conflicts to their customer, country and first timestamp."""
    valid_values = {name: _nullify_invalid(name) for name in INVOICE_FIELDS}
    valid_values["invoice_date"] = coalesce(
        valid_values["invoice_date"], _normalize_field("invoice_date")
    )
    variants = (
        raw.filter(F.col("invoice_no") != "")
        .select("invoice_no", *INVOICE_FIELDS)
        .distinct()
        .withColumns(valid_values)
    )
    compared_cols = [
        substring_index("invoice_date", " ", 1),
        F.col("customer_id"),
        F.col("country"),
    ]
    has_conflict = greatest(
        lit(False), *[F.min(col) != F.max(col) for col in compared_cols]
    )
    has_nulls = some(greatest(*[F.col(name).isNull() for name in INVOICE_FIELDS]))
    invoices = variants.groupBy("invoice_no").agg(
        *[F.min(name).alias(f"hinted_{name}") for name in INVOICE_FIELDS],
        (has_nulls & ~has_conflict).alias("helps"),
    )
    return Lookup(invoices.filter("helps").drop("helps"), ["invoice_no"])


def _build_description_lookup(raw: DataFrame) -> Lookup:
    """Map each stock code to its most frequent raw description, breaking ties lexicographically."""
    most_frequent = min_by("description", struct(-F.col("count"), "description"))
    descriptions = (
        raw.filter((F.col("stock_code") != "") & (trim("description") != ""))
        .groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code")
        .agg(most_frequent.alias("hinted_description"))
    )
    return Lookup(descriptions, ["stock_code"])


def run_repair_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired versions of the malformed history lines that have an unambiguous fix."""
    return repair_lines(read_history(spark, data_dir))
