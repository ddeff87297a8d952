"""Reference SQL (DuckDB dialect) stating what the queries return.

Reports without an entry have hand-derived cases in the tests. Each constant reads the source tables as views
of the same names and uses the default parameters of its query. Tests run them in DuckDB and compare the rows
with the Spark jobs; they are a check of the jobs, not a second implementation
that the library runs.
"""

from __future__ import annotations

from opsmetrics.plans.sql import marketplace, parcels, retention, roster, scan_quality, shops, workforce


def reference_sql(name: str) -> str:
    """Reference SQL of query ``name``."""
    return REFERENCE_SQL[name]


REFERENCE_SQL: dict[str, str] = {
    **roster.QUERIES, **marketplace.QUERIES, **scan_quality.QUERIES, **parcels.QUERIES, **retention.QUERIES, **shops.QUERIES, **workforce.QUERIES,
}
