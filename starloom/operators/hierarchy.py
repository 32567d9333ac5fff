"""Resolve parent-child hierarchies of any depth, including cycles, by pointer doubling.

After step k, a node's ``jump`` points to its ancestor 2**k levels up, so depth d takes about
log2(d) steps. A node whose jump has passed its root is resolved and excluded from later steps. The
transitive closure, which grows quadratically with a chain's length, is never built.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import MaterializedFrame, materialize_as_table, freeze

# A checkpoint retains its plan's size estimate, which each step's joins multiply. Periodically
# writing a table resets it; otherwise the planner's estimates grow to millions of digits.
_STEPS_PER_TABLE = 5


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from every ``id``. A node whose parent is not in ``nodes`` is a root.

    ``status`` is 'rooted', 'in_ring' (part of a cycle) or 'under_ring' (descendant of a cycle).
    Rooted nodes get their ``root``, ``depth`` and the ``path`` of ids from the root down, joined by
    '/'. ``children`` counts direct children, excluding self-references.
    """
    initial = _materialize_step(
        _build_parent_edges(nodes).selectExpr(
            "*", "id AS root", "0 AS depth", "string(id) AS path"
        )
    )
    rooted, unrooted = _resolve_root_paths(initial)
    cycle_members = _find_cycle_members(unrooted)
    unrooted_with_status = lookup(
        unrooted.rows.select("id", "parent"),
        cycle_members.join_side(
            cycle_members.rows.selectExpr("id", "'in_ring' AS status")
        ),
        ["id"],
    ).fillna("under_ring", "status")
    child_counts = (
        initial.rows.filter("parent <> id")
        .groupBy(F.col("parent").alias("id"))
        .agg(F.count("*").alias("children"))
    )
    return (
        rooted.selectExpr("id", "parent", "'rooted' AS status", "root", "depth", "path")
        .unionByName(unrooted_with_status, allowMissingColumns=True)
        .join(initial.join_side(child_counts), "id", "left")
        .fillna(0, "children")
    )


def roll_up(nodes: DataFrame) -> DataFrame:
    """Return the ``size`` and summed ``value`` (``total``) of the subtree rooted at each ``id``.

    Each node is counted once. Members of a cycle are all descendants of one another, so they share
    the same totals.
    """
    initial_sums = ["1L AS size", "value AS total"]
    step = _materialize_step(
        _build_parent_edges(nodes).selectExpr(
            "*", *initial_sums, "id AS low", "id AS ring", "true AS reached"
        )
    )
    partial_sums = step.rows.select("id", "value", "size", "total")
    for iteration in count(1):
        unresolved = _get_unresolved_nodes(step, iteration)
        if not (unresolved.count and step.measures.get("moved", True)):
            break
        partial_sums = partial_sums.union(
            unresolved.rows.selectExpr("jump", "NULL", "size", "total")
        )
        step = _materialize_step(_propagate_sums(unresolved), moved=F.count_if("moved"))

    cycle_totals = unresolved.rows.groupBy("ring").agg(
        F.count("*").alias("size"), F.sum("value").alias("total")
    )
    cycle_members = unresolved.rows.filter("reached").select("id", "value", "ring")
    subtree_totals = (
        partial_sums.groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in ("value", "size", "total")))
        .join(unresolved.join_side(cycle_members), "id", "left_anti")
    )
    return subtree_totals.unionByName(
        lookup(cycle_members, unresolved.join_side(cycle_totals), ["ring"]).drop("ring")
    )


def _build_parent_edges(nodes: DataFrame) -> DataFrame:
    valid_parents = nodes.selectExpr("id AS parent", "id AS jump")
    return lookup(nodes, valid_parents, ["parent"]).withColumn("parent", F.col("jump"))


def _materialize_step(df: DataFrame, **measures: Column) -> MaterializedFrame:
    return freeze(df, climbing=F.count("jump"), **measures)


def _get_unresolved_nodes(step: MaterializedFrame, iteration: int) -> MaterializedFrame:
    """Return the nodes that are still unresolved after a step."""
    df = step.rows.filter("jump IS NOT NULL")
    df = df if iteration % _STEPS_PER_TABLE else materialize_as_table(df)
    return replace(step, rows=df, count=step.measures["climbing"])


def _resolve_root_paths(step: MaterializedFrame) -> tuple[DataFrame, MaterializedFrame]:
    """Return the rooted nodes with their paths, and the nodes that never reach a root.

    Depths are contiguous, so once a step resolves no nodes, none of the remaining nodes has a root.
    """
    rooted, size_bytes = step.rows.limit(0), 0
    for iteration in count(1):
        rooted = rooted.unionByName(step.rows.filter("jump IS NULL"))
        unresolved = _get_unresolved_nodes(step, iteration)
        size_bytes = size_bytes + step.size_bytes
        if unresolved.count in (0, step.count):
            return rooted, unresolved
        jump_targets = rooted.unionByName(unresolved.rows).selectExpr(
            "id AS jump", "struct(jump, root, depth, path) AS far"
        )
        jump_targets = replace(step, size_bytes=size_bytes).join_side(jump_targets)
        step = _materialize_step(
            lookup(unresolved.rows, jump_targets, ["jump"]).selectExpr(
                "id",
                "parent",
                "far.jump",
                "far.root",
                "depth + 1 + far.depth AS depth",
                "concat(far.path, '/', path) AS path",
            )
        )


def _find_cycle_members(nodes: MaterializedFrame) -> MaterializedFrame:
    """Find cycle members by keeping only jump targets and doubling the jumps until convergence."""
    for iteration in count(1):
        jump_targets = replace(nodes, rows=nodes.rows.selectExpr("jump AS id"))
        next_jumps = nodes.join_side(
            nodes.rows.selectExpr("id AS jump", "jump AS farther")
        )
        doubled = lookup(
            jump_targets.matching(nodes.rows, ["id"]), next_jumps, ["jump"]
        )
        remaining = _get_unresolved_nodes(
            _materialize_step(doubled.selectExpr("id", "farther AS jump")), iteration
        )
        if remaining.count == nodes.count:
            return remaining
        nodes = remaining


def _propagate_sums(unresolved: MaterializedFrame) -> DataFrame:
    """Add each node's partial sums to its jump target, and double the jumps.

    At convergence, only nodes in cycles are still ``reached`` by a jump. The target of a long
    enough jump is in the cycle and holds its minimum id, which becomes the cycle id (``ring``).
    """
    jump_targets = unresolved.rows.selectExpr("id AS jump", "struct(jump, low) AS far")
    agg_expr = "struct(any(reached) AS reached, sum(size) AS size, sum(total) AS total) AS below"
    descendant_sums = unresolved.rows.groupBy(F.col("jump").alias("id")).agg(
        F.expr(agg_expr)
    )
    return (
        lookup(unresolved.rows, unresolved.join_side(jump_targets), ["jump"])
        .join(unresolved.join_side(descendant_sums), "id", "left")
        .selectExpr(
            "id",
            "value",
            "far.jump",
            "far IS NULL OR reached AND (below.reached IS NOT TRUE OR far.low < low) AS moved",
            "size + coalesce(below.size, 0) AS size",
            "total + coalesce(below.total, 0) AS total",
            "least(low, far.low) AS low",
            "far.low AS ring",
            "below.reached IS TRUE AS reached",
        )
    )
