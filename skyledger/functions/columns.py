"""Helpers for column references and identifier quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats any dots, spaces or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
