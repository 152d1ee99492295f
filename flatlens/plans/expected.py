"""SQL statements of what the deterministic named queries return.

Each ``sql/<name>.sql`` states the result of the query of that name in
DuckDB's dialect over the tables registered as views under their names
(``apartment_prices``, ``tbilisi_feed``, ``yerevan_feed``, ``baku_feed``).
They are independent restatements used to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files("flatlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The SQL statement for query ``name``."""
    return resources.files("flatlens.plans").joinpath("sql", f"{name}.sql").read_text()
