"""Escaping for column names derived from data values."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
