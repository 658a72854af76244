"""Table contracts: the declared shape and row rules of a table.

Spark's file tables enforce neither NOT NULL nor keys, so a contract states them and the
operators in ``quarry.operators.quality`` and ``quarry.operators.keyed`` check them as jobs.
A contract is plain data: a schema plus the rules that a database would enforce on insert.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Contract:
    """Declared shape of a table.

    ``not_null``: columns that may not be null, checked in order.
    ``max_length``: string columns with a maximum length in characters; trailing spaces are cut
    before measuring, as a ``varchar(n)`` column does.
    ``domains``: columns whose values must be one of an ordered list, compared exactly.
    ``key``: columns that identify a row; no key may occur twice.
    """

    name: str
    schema: StructType
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def constraints(self) -> dict:
        """The constraints as plain values, to store with a table."""
        return {
            "not_null": list(self.not_null),
            "max_length": self.max_length,
            "domains": {column: list(values) for column, values in self.domains.items()},
            "key": list(self.key),
        }

    def rule_checks(self) -> list[tuple[str, Column]]:
        """(rule name, column that is true when the row breaks the rule), in a fixed order."""
        checks: list[tuple[str, Column]] = []
        for c in self.not_null:
            checks.append((f"null_{c}", F.col(c).isNull()))
        for c, n in self.max_length.items():
            checks.append((f"long_{c}", F.length(F.rtrim(F.col(c))) > n))
        for c, values in self.domains.items():
            checks.append((f"{c}_domain", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
        return checks

    def broken_rules(self) -> Column:
        """An array of the names of the rules a row breaks; empty for a valid row."""
        checks = self.rule_checks()
        if not checks:
            return F.array().cast("array<string>")
        return F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
            lambda r: r.isNotNull(),
        )

    def is_valid(self) -> Column:
        """True for a row that breaks no row rule (null-safe: unknown counts as broken)."""
        cond = F.lit(True)
        for _, broken in self.rule_checks():
            cond = cond & F.coalesce(~broken, F.lit(False))
        return cond


CITY = Contract(
    name="city",
    schema=StructType(
        [
            StructField("city_id", LongType()),
            StructField("city_name", StringType()),
            StructField("expense", LongType()),
        ]
    ),
    not_null=("city_id", "city_name", "expense"),
    max_length={"city_name": 200},
    key=("city_id",),
)

# The gender domain is ordered: reports sort M before F.
GENDERS = ("M", "F")

CUSTOMER = Contract(
    name="customer",
    schema=StructType(
        [
            StructField("customer_id", LongType()),
            StructField("customer_name", StringType()),
            StructField("gender", StringType()),
            StructField("age", IntegerType()),
        ]
    ),
    not_null=("customer_id", "customer_name", "gender", "age"),
    max_length={"customer_name": 200},
    domains={"gender": GENDERS},
    key=("customer_id",),
)

VISIT = Contract(
    name="visit",
    schema=StructType(
        [
            StructField("customer_id", LongType()),
            StructField("city_id_visited", LongType()),
            StructField("date_visited", DateType()),
            StructField("logged_at", TimestampNTZType()),
        ]
    ),
    not_null=("customer_id", "city_id_visited", "date_visited", "logged_at"),
)
