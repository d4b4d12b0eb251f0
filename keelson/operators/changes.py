"""Detached entity graphs sent for saving: entity states, identity resolution, graph walks and
applying a graph's changes to a stored table.

Graphs are independent, so every step partitions by ``graph_id``; the breadth-first walk runs one
join per depth level over all graphs at once, cutting the lineage with reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import shared_dir

REFERENCE_TYPES = ("Category",)


def entity_state() -> F.Column:
    """Added, Deleted, Modified or Unchanged from the change flags; reference data is Unchanged."""
    return (
        F.when(F.col("entity_type").isin(*REFERENCE_TYPES), F.lit("Unchanged"))
        .when(F.col("is_new"), F.lit("Added"))
        .when(F.col("is_deleted"), F.lit("Deleted"))
        .when(F.col("is_changed"), F.lit("Modified"))
        .otherwise(F.lit("Unchanged"))
    )


def key_state() -> F.Column:
    """State for clients that send only keys and delete marks: Deleted first, then Modified with a key
    and Added without one. Reference data is Unchanged."""
    return (
        F.when(F.col("entity_type").isin(*REFERENCE_TYPES), F.lit("Unchanged"))
        .when(F.col("is_deleted"), F.lit("Deleted"))
        .when(F.col("key_set"), F.lit("Modified"))
        .otherwise(F.lit("Added"))
    )


def classify_changes(entities: DataFrame) -> DataFrame:
    return entities.select("graph_id", "entity_id", "entity_type", entity_state().alias("state"))


def resolve_identity(entities: DataFrame) -> DataFrame:
    """One instance per (graph, entity); ``conflict`` when the occurrences differ (nulls equal)."""
    others = [c for c in entities.columns if c not in ("graph_id", "entity_id")]
    return entities.groupBy("graph_id", "entity_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        (F.count_distinct(F.struct(*others)) > 1).alias("conflict"),
    )


def graph_edges(entities: DataFrame) -> DataFrame:
    """Distinct (graph, src, dst) for refs whose target is an entity of the same graph."""
    nodes = entities.select("graph_id", F.col("entity_id").alias("dst")).distinct()
    refs = entities.select("graph_id", F.col("entity_id").alias("src"), F.explode("refs").alias("r")).select(
        "graph_id", "src", F.col("r.target_id").alias("dst"))
    return refs.join(nodes, ["graph_id", "dst"], "left_semi").distinct()


def track_graph(entities: DataFrame) -> DataFrame:
    """Breadth-first walk from each graph's root: every reachable entity once, with its depth and
    ``via``, the smallest entity id one level up with an edge to it. Reference entities are
    reached but not expanded; cycles end because visited entities are never revisited.

    Each level is one join of the frontier with the edges and an anti-join with the levels found
    so far, for all graphs at once. Every level is checkpointed once, so the lineage stays short
    and earlier levels are never rewritten.
    """
    spark = entities.sparkSession
    shared_dir(spark)
    stop = entities.filter(F.col("entity_type").isin(*REFERENCE_TYPES)).select(
        "graph_id", F.col("entity_id").alias("src")).distinct()
    edges = graph_edges(entities).join(stop, ["graph_id", "src"], "left_anti").checkpoint()
    frontier = entities.filter("is_root").select(
        "graph_id", "entity_id", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("via")).distinct().checkpoint()
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        seen = levels[0].select("graph_id", "entity_id")
        for level in levels[1:]:
            seen = seen.unionByName(level.select("graph_id", "entity_id"))
        step = frontier.select("graph_id", F.col("entity_id").alias("src")).join(edges, ["graph_id", "src"])
        new = (
            step.join(seen.withColumnRenamed("entity_id", "dst"), ["graph_id", "dst"], "left_anti")
            .groupBy("graph_id", "dst")
            .agg(F.min("src").alias("via"))
            .select("graph_id", F.col("dst").alias("entity_id"), F.lit(depth).alias("depth"), "via")
            .checkpoint()
        )
        if new.isEmpty():
            break
        levels.append(new)
        frontier = new
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def save_entity_graphs(
    entities: DataFrame, lines: DataFrame, state: F.Column | None = None, soft_delete: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Apply each valid graph's OrderLine changes to ``lines``; returns (next lines, rejected graphs).

    A graph is rejected when an Added or Modified line has a quantity outside 1..100
    (``bad_quantity``), an Added line is stored already (``existing_key``) or an entity occurs twice in it
    (``duplicate_entity``). A line changed by several valid graphs is left alone. Added lines are
    inserted under the graph's root order; Modified lines take the new quantity; Deleted lines go. An
    entity absent from every graph is kept. ``state`` replaces the flags' rule for entity states. With
    ``soft_delete`` the result has a column ``deleted``, and Deleted lines stay with it set.
    """
    stored = lines.select(F.col("line_id").alias("entity_id"), F.lit(True).alias("_stored")).distinct()
    e = entities.withColumn("state", entity_state() if state is None else state).join(stored, "entity_id", "left")
    q = F.col("quantity")
    per_graph = e.groupBy("graph_id").agg(
        F.max(F.when((F.col("entity_type") == "OrderLine") & F.col("state").isin("Added", "Modified")
                     & (q.isNull() | (q < 1) | (q > 100)), 1).otherwise(0)).alias("_badq"),
        (F.count(F.lit(1)) > F.count_distinct("entity_id")).alias("_dup"),
        F.max(F.when((F.col("entity_type") == "OrderLine") & (F.col("state") == "Added") & F.col("_stored"), 1).otherwise(0)).alias("_kept"),
        F.min_by("entity_id", F.struct(F.when(F.col("is_root"), 0).otherwise(1), F.col("entity_id"))).alias("_root"),
    )
    reason = F.when(F.col("_dup"), F.lit("duplicate_entity")).when(F.col("_badq") == 1, F.lit("bad_quantity")).when(
        F.col("_kept") == 1, F.lit("existing_key"))
    # Both results need the verdicts; they are small and worked out once.
    shared_dir(entities.sparkSession)
    graphs = per_graph.select("graph_id", "_root", reason.alias("reason")).checkpoint()
    rejected = graphs.filter(F.col("reason").isNotNull()).select("graph_id", "reason")
    valid = graphs.filter(F.col("reason").isNull()).select("graph_id", F.col("_root").alias("root_id"))
    changes = (
        e.filter((F.col("entity_type") == "OrderLine") & (F.col("state") != "Unchanged"))
        .join(valid, "graph_id")
        .select(F.col("entity_id").alias("line_id"), "state", "quantity", "root_id", "graph_id")
    )
    single = changes.groupBy("line_id").agg(
        F.count_distinct("graph_id").alias("_graphs"), F.first("state").alias("state"),
        F.first("quantity").alias("new_quantity"), F.first("root_id").alias("root_id"),
    ).filter(F.col("_graphs") == 1).drop("_graphs")
    target = lines.dropDuplicates(["line_id"])
    j = target.join(single, "line_id", "left")
    gone = F.coalesce(F.col("state") == "Deleted", F.lit(False))
    mark = [gone.alias("deleted")] if soft_delete else []
    kept = (j if soft_delete else j.filter(~gone)).select(
        "order_id", "line_id", "product_id",
        F.when(F.col("state") == "Modified", F.col("new_quantity")).otherwise(F.col("quantity")).alias("quantity"),
        "unit_price", "currency", *mark,
    )
    inserts = single.filter(F.col("state") == "Added").join(target.select("line_id"), "line_id", "left_anti").select(
        F.col("root_id").alias("order_id"), "line_id", F.lit(None).cast("string").alias("product_id"),
        F.col("new_quantity").alias("quantity"), F.lit(None).cast("decimal(18,4)").alias("unit_price"),
        F.lit(None).cast("string").alias("currency"), *([F.lit(False).alias("deleted")] if soft_delete else []),
    )
    return kept.unionByName(inserts), rejected
