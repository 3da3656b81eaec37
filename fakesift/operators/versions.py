"""Deduplicate listings to their latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fakesift.schema import quoted


def newest_versions(versions: DataFrame, **across_versions: Column) -> DataFrame:
    """Return the latest row per ``id``, ordered by ``updated_at`` and then ``update_id``. Nulls count as oldest.

    Columns named in ``across_versions`` are aggregated over all versions instead of taken from the latest one.
    Map-side aggregation keeps one row per id and task, so listings with many versions shuffle few rows.
    """
    columns_sql = ", ".join(
        quoted(name) for name in versions.columns if name not in across_versions
    )
    latest = F.expr(f"max_by(struct({columns_sql}), (updated_at, update_id)) AS winner")
    merged = versions.groupBy("id").agg(
        latest, *[expr.alias(name) for name, expr in across_versions.items()]
    )
    return merged.select("winner.*", *across_versions)
