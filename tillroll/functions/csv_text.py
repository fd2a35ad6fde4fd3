"""Split CSV text stored in a column, where each file may have its own header."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Match a delimiter and the following field: either fully double-quoted or up to the next delimiter.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf";({QUOTED_FIELD_PATTERN}(?=;|\z)|[^;]*+)"


def non_blank_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR, dropping lines that are empty or contain only spaces."""
    normalized = replace(text, lit("\r"), lit("\n"))
    return F.filter(split(normalized, "\n"), lambda line: ltrim(line) != "")


def split_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into fields, including empty ones.

    Double-quoted fields may contain delimiters and doubled quotes, and are returned unquoted. Any
    other quote is treated as literal text. The slower regex only runs on lines where a field
    starts with a quote.
    """
    padded = concat(lit(";"), line)
    parsed_fields = transform(regexp_extract_all(padded, lit(FIELD_PATTERN)), _unquote)
    return when(padded.contains(';"'), parsed_fields).otherwise(split(line, ";"))


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"^{QUOTED_FIELD_PATTERN}\z"), inner
    ).otherwise(field)
