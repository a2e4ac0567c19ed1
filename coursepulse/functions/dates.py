"""Calendar helpers shared by the monthly and quarterly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(d, "month")


def quarter_label(d: Column) -> Column:
    """Quarter label such as ``2023-Q4`` (NULL stays NULL)."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def previous_month(month: Column) -> Column:
    return F.add_months(month, -1)


def to_date_col(value) -> Column:
    """Accept a ``yyyy-mm-dd`` string, a ``datetime.date`` or a date Column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")
