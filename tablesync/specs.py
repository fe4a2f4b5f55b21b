"""Descriptions of what to load: source connections and manifest entries."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Row


@dataclasses.dataclass(frozen=True)
class JdbcSource:
    """A relational source reached over JDBC.

    ``dialect`` selects the SQL spelling used for generated predicates (``oracle``, ``postgresql``,
    ``mysql`` or ``derby``). ``options`` pass through to Spark's JDBC reader, for example
    ``customSchema`` or ``sessionInitStatement``.
    """

    url: str
    dialect: str = "oracle"
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    fetch_size: int = 10_000
    #: Statement timeout in seconds (``queryTimeout``); connection timeouts are driver properties
    #: and go in ``options`` (for example ``oracle.net.CONNECT_TIMEOUT``).
    query_timeout_s: int | None = 12 * 3600
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    #: Spark types to cast columns to after reading, for sources that cannot hold some values
    #: natively (for example NaN doubles kept as text by a database without NaN support).
    column_types: Mapping[str, str] = dataclasses.field(default_factory=dict)
    #: For a column, another one that holds its exact value as text where JDBC would change it: timestamps
    #: travel in a calendar that lacks 5 to 14 October 1582. The text column is left out of the result.
    exact_text: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {"fetchsize": str(self.fetch_size)}
        if self.query_timeout_s is not None:
            props["queryTimeout"] = str(self.query_timeout_s)
        if self.driver:
            props["driver"] = self.driver
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        props.update(self.options)
        return props


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """One manifest entry: which source table to load, how, and into which target."""

    group_name: str
    oracle_name: str
    bq_name: str
    query: str
    reload: bool = False
    date_column: str | None = None
    start_date: str | None = None
    day_partitioned: bool = False
    month_column: str | None = None

    @property
    def owner(self) -> str:
        return self.oracle_name.strip().split(".", 1)[0].upper()

    @property
    def table(self) -> str:
        parts = self.oracle_name.strip().split(".", 1)
        return (parts[1] if len(parts) > 1 else parts[0]).upper()

    @property
    def is_heavy(self) -> bool:
        return "_heavy_" in self.group_name

    @property
    def is_incremental(self) -> bool:
        return bool(self.date_column and self.date_column.strip()) and not self.reload

    @classmethod
    def from_row(cls, row: Row | Mapping) -> TableSpec:
        d = row.asDict() if isinstance(row, Row) else dict(row)
        return cls(
            group_name=d["group_name"],
            oracle_name=d["oracle_name"],
            bq_name=d["bq_name"],
            query=d["query"],
            reload=bool(d.get("reload") or False),
            date_column=d.get("date_column"),
            start_date=d.get("start_date"),
            day_partitioned=bool(d.get("day_partitioned") or False),
            month_column=d.get("month_column"),
        )
