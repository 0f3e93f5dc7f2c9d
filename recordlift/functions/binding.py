"""Helpers that bind an expensive expression to a name so Spark evaluates it only once.

Spark SQL has no ``let``: an expression used twice is evaluated twice, and a filter on a derived column inlines
that column's expression. For JSON parsing this multiplies the cost of a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(name: str, value: Column | str, body: str) -> Column:
    """Evaluate the SQL expression ``body`` with ``name`` bound to ``value``."""
    return F.get(
        F.call_function("transform", F.array(value), F.expr(f"{name} -> {body}")), 0
    )


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL string equivalent of ``let``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing."""
    return df.select("*", F.explode(F.array(value)).alias(name))
