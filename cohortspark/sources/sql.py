"""Any SQL result as an event table.

Users write their own SQL over the export's tables; the result then goes
through the same feature step as the built-in extractors (anchor, reduce,
deduplicate, check). The SQL is planned by Catalyst together with everything
downstream, so no intermediate result is materialised.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from .tables import Tables


def sql_source(tables: Tables, query: str, views: Iterable[str]) -> DataFrame:
    """Run ``query`` with the named tables registered as views."""
    tables.register_views(views)
    return tables.spark.sql(query)
