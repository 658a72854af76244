"""Row filters that keep the rows a constrained source table would have accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.contracts import CITY, CUSTOMER, VISIT


def valid_visits(visits: DataFrame) -> DataFrame:
    """Visit rows with no null column. Repeated rows are kept: every one is a visit."""
    return visits.where(VISIT.is_valid())


def valid_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with no null, a name of at most 200 characters and gender exactly M or F.

    Repeated ids are kept; each such row joins on its own.
    """
    return customers.where(CUSTOMER.is_valid())


def valid_cities(cities: DataFrame) -> DataFrame:
    """City rows with no null and a name of at most 200 characters; repeated ids are kept."""
    return cities.where(CITY.is_valid())
