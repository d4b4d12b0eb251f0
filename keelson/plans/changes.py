"""Jobs over the tracked entity graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import changes as ops
from keelson.plans.outputs import store
from keelson.sources import read_table


def _entities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_entities")


def classify_changes(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_changes(_entities(spark, base))


def resolve_identity(spark: SparkSession, base: str) -> DataFrame:
    return ops.resolve_identity(_entities(spark, base))


def track_graph(spark: SparkSession, base: str) -> DataFrame:
    return ops.track_graph(_entities(spark, base))


def save_entity_graphs(spark: SparkSession, base: str) -> DataFrame:
    """The next version of the order lines; rejected graphs are written beside it with their reason."""
    lines, rejected = ops.save_entity_graphs(_entities(spark, base), read_table(spark, base, "order_lines"))
    return store("save_entity_graphs", lines=lines, rejected=rejected)["lines"]


def save_keyed_graphs(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`save_entity_graphs` for clients that send keys and delete marks; deleted lines stay, marked."""
    lines, rejected = ops.save_entity_graphs(
        _entities(spark, base), read_table(spark, base, "order_lines"), ops.key_state(), soft_delete=True)
    return store("save_keyed_graphs", lines=lines, rejected=rejected)["lines"]


def rejected_entity_graphs(spark: SparkSession, base: str) -> DataFrame:
    _, rejected = ops.save_entity_graphs(_entities(spark, base), read_table(spark, base, "order_lines"))
    return rejected


CLASSIFY_CHANGES_SQL = """
SELECT graph_id, entity_id, entity_type,
  CASE WHEN entity_type = 'Category' THEN 'Unchanged' WHEN is_new THEN 'Added' WHEN is_deleted THEN 'Deleted'
       WHEN is_changed THEN 'Modified' ELSE 'Unchanged' END AS state
FROM tracked_entities
"""

RESOLVE_IDENTITY_SQL = """
SELECT graph_id, entity_id, count(*)::BIGINT AS occurrences,
  count(DISTINCT (entity_type, is_root, key_set, is_new, is_changed, is_deleted, quantity, refs)) > 1 AS conflict
FROM tracked_entities GROUP BY graph_id, entity_id
"""
