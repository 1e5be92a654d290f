"""CSV export of reports in the saved-results format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fractions and means are written as plain decimals with this many places
# (never in exponent notation).
DECIMAL_PLACES = 20


def plain_text_columns(df: DataFrame, places: int = DECIMAL_PLACES) -> DataFrame:
    """Render floating-point columns as plain decimal text; others unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            cols.append(F.format_string(f"%.{places}f", F.col(f.name).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write one UTF-8 CSV with a header, in the report's row order.

    Fields holding a comma, quote or line break are quoted with quotes
    doubled; outer spaces are kept; NULL is an empty field. Reports are
    bounded (a calendar or a list of groups), so one ordered output file is
    written from a single partition, sorted there by the rows' earlier places.
    """
    (
        plain_text_columns(report)
        .withColumn("_place", F.monotonically_increasing_id())
        .repartition(1)
        .sortWithinPartitions("_place")
        .drop("_place")
        .write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )
