"""Reference SQL for queries whose result SQL can state exactly.

The statements live in :mod:`cinerank.plans.reference_sql`; each computes a
query's result in DuckDB's dialect over the input tables registered as views
under their own names.  Tests run the query on Spark and the SQL on DuckDB and
compare the rows.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL text."""
    from cinerank.plans.reference_sql import ORACLES

    return dict(ORACLES)
