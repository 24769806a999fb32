"""Loading the alert rule file.

Rules are a small CSV file with a header (``id, humidity_min, humidity_max,
temperature_min, temperature_max, code, message``) and quoted messages. The
file is read with a declared all-text schema, so nothing is inferred: codes
such as ``0214`` keep their leading zero and bounds are read as numbers only
by :func:`typed_rules`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.numbers import bound_value
from roomsense.schemas import BOUND_COLUMNS, RULE_TEXT_SCHEMA


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rule file as text cells; ``id`` as a long."""
    return (
        spark.read.schema(RULE_TEXT_SCHEMA)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def typed_rules(rules_text: DataFrame) -> DataFrame:
    """Rules with double bounds; unreadable bound texts become null.

    ``code`` and ``message`` are kept verbatim, blanks and leading zeros
    included.
    """
    return rules_text.select(
        F.col("id"),
        *[bound_value(F.col(c)).alias(c) for c in BOUND_COLUMNS],
        F.col("code"),
        F.col("message"),
    )


def show_rules(rules: DataFrame, max_rows: int = 1000) -> None:
    """Print the rule table untruncated (rule files are small by nature)."""
    rules.orderBy("id").show(max_rows, truncate=False)
