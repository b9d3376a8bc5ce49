"""Quote column names and normalise raw headers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, lower, regexp_extract_all


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def clean_column_name(header_field: Column) -> Column:
    """Convert a header such as `` Flow Byts/s`` to the column name ``flow_byts_s``."""
    words = regexp_extract_all(lower(header_field), lit("[a-z0-9]+"), 0)
    return array_join(words, "_")
