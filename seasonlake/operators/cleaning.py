"""Repair invalid UTF-8 in text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.functions.selections import any_of
from seasonlake.functions.text import needs_utf8_repair, repair_utf8


def repair_text(df: DataFrame, *columns: str, flag: str = "repaired") -> DataFrame:
    """Convert binary or malformed string columns to valid UTF-8, and flag rows that had any invalid value.

    Valid characters and nulls are left unchanged, so the repair is idempotent.
    """
    needs_repair = any_of(needs_utf8_repair(F.col(name)) for name in columns)
    return df.withColumns(
        {**{name: repair_utf8(F.col(name)) for name in columns}, flag: needs_repair}
    )
