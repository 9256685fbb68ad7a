"""Dates as payers write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def publication_date(text: Column) -> Column:
    """A header date read as YYYY-MM-DD or MM/DD/YYYY; NULL when it is neither."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def iso_date(text: Column) -> Column:
    """A date read strictly as YYYY-MM-DD; NULL otherwise."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def date_form(text: Column) -> Column:
    """'iso', 'us', 'missing' (NULL) or 'other' for a date text."""
    return (
        F.when(text.isNull(), "missing")
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), "iso")
        .when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), "us")
        .otherwise("other")
    )
