"""Text column expressions and the join key between findings and documents."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

from tillroll.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so the join key also includes a hash of the document text.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, keeping the column name."""
    return coalesce(col(name), lit("")).alias(name)


def text_hash() -> Column:
    """Compute the ``text_hash`` component of ``DOCUMENT_KEY``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words from the text, delimited by ASCII whitespace by default."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return get(transform(array(value), body), 0)


def join_findings(
    docs: DataFrame, findings: Lookup, stored_keys: DataFrame | None
) -> DataFrame:
    """Left join documents to their findings on ``DOCUMENT_KEY``.

    Each document is nested in a ``row`` struct to avoid column name collisions with the findings.
    """
    keyed = docs.select(struct("*").alias("row"), "doc_id", text_hash())
    return findings.attach(keyed, "left", stored_keys)


def drop_rejected(
    docs: DataFrame, results: DataFrame, is_rejected: Column
) -> DataFrame:
    """Drop documents whose row in ``results`` matches ``is_rejected``, preserving all columns."""
    rejected = (
        results.filter(is_rejected)
        .select(*DOCUMENT_KEY, lit(True).alias("goes"))
        .distinct()
    )
    joined = join_findings(docs, Lookup(rejected, DOCUMENT_KEY), results)
    return joined.filter(col("goes").isNull()).select("row.*")
