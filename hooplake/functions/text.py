"""String cleaning and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HONOUR_MARKER = "*"
NO_BREAK_SPACE = "\u00a0"


def column_named(name: str) -> Column:
    """Reference a column by its quoted name. Source headers may contain dots, which `col` parses as nested fields."""
    return F.col(f"`{name.replace('`', '``')}`")


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since the source CSV cannot distinguish them from missing values."""
    return F.nullif(text, F.lit(""))


def strip_marker(name: Column | str) -> Column:
    """Remove every `*`, the honour marker used in some player records, from a name."""
    return F.replace(name, F.lit(HONOUR_MARKER))


def fold_name(name: Column | str) -> Column:
    """Normalize a name: strip markers, collapse and trim spaces, and lowercase. Accents are preserved."""
    return F.lower(
        F.trim(F.regexp_replace(strip_marker(name), f"[ {NO_BREAK_SPACE}]+", " "))
    )
