"""Propagate order header and line changes to a line-grain fact table."""

import math
from collections.abc import Collection
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import parcels
from starloom.operators.lookups import without
from starloom.storage.checkpoints import MaterializedFrame, freeze
from starloom.storage.parquet import WRITERS_PER_SHARD

MAX_LINES_TOGETHER = 100_000

_HEADERS_PER_TASK = 50_000
_HUGE_ORDER_SALT_BUCKETS = 256
_LINE_KEY = ["order_id", "product_id"]


def build_fact_from_extract(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each order line to its header.

    Orphan lines are kept as soft-deleted rows so that they can become active when a later change
    supplies the header.
    """
    active_headers = headers.selectExpr("*", "0 AS is_deleted")
    return lines.join(active_headers, "order_id", "left").fillna(1, "is_deleted")


def find_skewed_or_duplicate_orders(
    headers: DataFrame, lines: DataFrame
) -> MaterializedFrame:
    """Return the ids of orders with duplicate headers or too many lines for one task.

    Buckets of 64 consecutive ids are counted first, then individual orders only in flagged buckets.
    """

    def find_outliers(ids: DataFrame, name: str) -> MaterializedFrame:
        header_bitmap = (
            "bit_or(IF(is_line, 0L, shiftleft(1L, int(coalesce(order_id, 0) & 63))))"
        )
        has_duplicates = f"count_if(NOT is_line) > bit_count({header_bitmap})"
        is_outlier = f"count_if(is_line) > {MAX_LINES_TOGETHER} OR {has_duplicates} AS is_unusual"
        return freeze(
            ids.groupBy(name).agg(F.expr(is_outlier)).filter("is_unusual").select(name)
        )

    ids = (
        lines.selectExpr("order_id", "true AS is_line")
        .union(headers.selectExpr("order_id", "false"))
        .withColumn("run", F.shiftright("order_id", 6))
    )
    outlier_buckets = find_outliers(ids, "run")
    if not outlier_buckets.count:
        return replace(outlier_buckets, rows=outlier_buckets.rows.toDF("order_id"))
    return find_outliers(outlier_buckets.matching(ids, ["run"]), "order_id")


def partition_headers_by_shard(headers: DataFrame, shard: str) -> DataFrame:
    """Add ``shard`` to the headers and cluster each shard into a few partitions sorted by key.

    Uses the columnar shuffle in ``parcels`` unless the task count exceeds its limit.
    """
    allocation, num_tasks = _plan_task_allocation(headers, shard)
    assigned_df = _assign_tasks(headers, shard, allocation)
    if num_tasks > parcels.MAX_TASKS:
        shuffled_df = assigned_df.repartitionById(num_tasks, F.expr("int(task)")).drop(
            "task"
        )
    else:
        shuffled_df = parcels.apply_by_task(
            [assigned_df], num_tasks, lambda table: table, headers.schema
        )
    return shuffled_df.withColumn("shard", F.expr(shard)).sortWithinPartitions(
        "shard", "order_id"
    )


def build_fact_from_extract_by_shard(
    headers: DataFrame,
    lines: DataFrame,
    shard: str,
    header_count: int,
    outliers: MaterializedFrame,
) -> DataFrame:
    """Like ``build_fact_from_extract``, with each ``shard`` in a few partitions sorted by key.

    A regular join would require a second shuffle, with each line carrying a copy of its header.
    Instead, lines and headers are co-partitioned by span (a sixteenth of a shard's ids) and joined
    locally. This uses the columnar shuffle in ``parcels`` unless the task count exceeds its limit.
    Only ``outliers``, from ``find_skewed_or_duplicate_orders``, are joined first and then salted
    across many tasks.
    """
    allocation, num_tasks = _plan_task_allocation(lines, shard, header_count)
    if num_tasks > parcels.MAX_TASKS:
        return _forward_fill_headers(headers, lines, shard, header_count, outliers)

    def assign_regular_orders(rows: DataFrame) -> DataFrame:
        if outliers.count:
            rows = without(rows, outliers.join_side(outliers.rows), ["order_id"])
        return _assign_tasks(rows, shard, allocation)

    def join_headers(task_lines: pa.Table, task_headers: pa.Table) -> pa.Table:
        ids = task_headers["order_id"].combine_chunks()
        header_indices = pc.index_in(task_lines["order_id"], ids, skip_nulls=True)
        matched = task_headers.drop_columns("order_id").take(header_indices)
        matched = matched.append_column(
            "is_deleted", header_indices.is_null().cast(pa.int32())
        )
        col_names = task_lines.column_names + matched.column_names
        return pa.table(task_lines.columns + matched.columns, col_names)

    lines = lines.select(*_LINE_KEY, *lines.drop(*_LINE_KEY).columns)
    regular_dfs = [assign_regular_orders(lines), assign_regular_orders(headers)]
    schema = build_fact_from_extract(headers, lines).schema
    fact = parcels.apply_by_task(regular_dfs, num_tasks, join_headers, schema)
    if outliers.count:
        outlier_dfs = (
            outliers.matching(rows, ["order_id"]) for rows in (headers, lines)
        )
        salt = F.pmod(F.hash("product_id"), _HUGE_ORDER_SALT_BUCKETS)
        num_partitions = max(num_tasks, WRITERS_PER_SHARD)
        fact = fact.unionByName(
            build_fact_from_extract(*outlier_dfs).repartition(
                num_partitions, F.expr(shard), salt
            )
        )
    return fact.withColumn("shard", F.expr(shard)).sortWithinPartitions(
        "shard", *_LINE_KEY
    )


def _span_id(shard: str) -> Column:
    return F.expr(f"coalesce(({shard}) * 16 + (shiftright(order_id, 16) & 15), 0)")


def _assign_tasks(rows: DataFrame, shard: str, lanes: DataFrame) -> DataFrame:
    # Co-locate buckets of 64 ids: adjacent orders compress well and share a distinct-count bitmap.
    task_expr = "first_task + pmod(hash(shiftright(order_id, 6)), lanes) AS task"
    joined_df = rows.withColumn("span", _span_id(shard)).join(
        F.broadcast(lanes), "span"
    )
    return joined_df.selectExpr(*rows.columns, task_expr)


def _plan_task_allocation(
    rows: DataFrame, shard: str, header_count: int | None = None
) -> tuple[DataFrame, int]:
    """Return the ``first_task`` and task count (``lanes``) per ``span``, and the total task count.

    Adjacent small spans share a task, and large spans are split across several. If
    ``header_count`` is omitted, ``rows`` are assumed to be the headers.
    """
    span_sizes = rows.groupBy(_span_id(shard)).count().collect()
    row_count = sum(size for _, size in span_sizes)
    rows_per_header = 1 if header_count is None else row_count / max(header_count, 1)
    capacity = min(parcels.ROWS_PER_TASK, max(rows_per_header, 1) * _HEADERS_PER_TASK)
    spans, num_tasks, remaining_capacity = [], 0, 0
    for span_id, size in sorted(span_sizes):
        span_tasks = math.ceil(size / parcels.ROWS_PER_TASK)
        if size > remaining_capacity:
            num_tasks = num_tasks + span_tasks
            remaining_capacity = capacity
        remaining_capacity -= size
        spans.append(
            {"span": span_id, "first_task": num_tasks - span_tasks, "lanes": span_tasks}
        )
    schema = pa.schema(dict.fromkeys(["span", "first_task", "lanes"], pa.int64()))
    return rows.sparkSession.createDataFrame(pa.Table.from_pylist(spans, schema)), max(
        num_tasks, 1
    )


def _pack_into_struct(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    return rows.select(*key, F.struct(*rows.drop(*key).columns).alias(name))


def _forward_fill_headers(
    headers: DataFrame,
    lines: DataFrame,
    shard: str,
    header_count: int,
    outliers: MaterializedFrame,
) -> DataFrame:
    """Partition by shard with a regular shuffle and forward-fill each header onto its lines."""
    headers = _pack_into_struct(
        headers.filter("order_id IS NOT NULL"), ["order_id"], "header"
    )
    lines = _pack_into_struct(lines, _LINE_KEY, "line")
    rows = lines.unionByName(headers, allowMissingColumns=True)
    rows = rows.withColumn("lane", F.pmod(F.hash("order_id"), WRITERS_PER_SHARD))
    if outliers.count:
        salted_df = (
            outliers.matching(lines, ["order_id"])
            .join(outliers.matching(headers, ["order_id"]), "order_id", "left")
            .withColumn("lane", F.pmod(F.hash("product_id"), _HUGE_ORDER_SALT_BUCKETS))
        )
        rows = without(
            rows, outliers.join_side(outliers.rows), ["order_id"]
        ).unionByName(salted_df)

    num_tasks = header_count // _HEADERS_PER_TASK
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window_spec = (
        "PARTITION BY shard, order_id, lane ORDER BY line IS NOT NULL, product_id"
    )
    first_header = f"first(header) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        rows.withColumn("shard", F.expr(shard))
        .repartition(
            *([num_tasks] if num_tasks > shuffle_partitions else []), "shard", "lane"
        )
        .withColumn("header", F.expr(f"coalesce(header, {first_header})"))
        .filter("line IS NOT NULL")
        .selectExpr(
            "shard",
            "order_id",
            "product_id",
            "line.*",
            "header.*",
            "int(header IS NULL) AS is_deleted",
        )
    )


def compute_fact_delta(
    current_fact: DataFrame,
    images: DataFrame,
    header_cols: Collection[str],
    line_cols: Collection[str],
) -> DataFrame:
    """Return the rows to append so that the fact table reflects the CDC after-images in ``images``.

    ``current_fact`` holds the latest fact row per line, with ``is_deleted`` and the
    ``line_position`` and ``header_position`` of the changes it reflects. ``images`` holds the
    latest state of headers (null ``product_id``) and lines, with ``position`` and ``is_removed``.
    A line without an image keeps the values of its fact row, even a soft-deleted one, so restoring
    a header restores its lines.

    A line is active if both it and its header exist. The result has an upsert for each active line
    whose line or header position changed, and a soft delete, with the previous values, for each
    line that became inactive. ``cause`` records whether the 'line' or the 'header' triggered the
    change. Replayed or superseded changes leave positions unchanged and so produce no rows.
    """
    cdc_cols = ["position", "is_removed"]
    lines = images.filter("product_id IS NOT NULL").select(
        *_LINE_KEY, *cdc_cols, *line_cols
    )
    headers = images.filter("product_id IS NULL").select(
        "order_id", *cdc_cols, *header_cols
    )
    joined_df = (
        _pack_into_struct(current_fact, _LINE_KEY, "old")
        .join(_pack_into_struct(lines, _LINE_KEY, "line"), _LINE_KEY, "full")
        .join(_pack_into_struct(headers, ["order_id"], "header"), "order_id", "left")
    )
    return _select_changed_rows(joined_df, header_cols, line_cols)


def has_huge_order(rows: DataFrame) -> bool:
    """Return whether any order has too many rows for one task."""
    return (
        not rows.groupBy("order_id")
        .count()
        .filter(f"count > {MAX_LINES_TOGETHER}")
        .isEmpty()
    )


def compute_fact_delta_by_order(
    fact_log: DataFrame,
    image_log: DataFrame,
    header_cols: Collection[str],
    line_cols: Collection[str],
) -> DataFrame:
    """Like ``compute_fact_delta``, but with a single shuffle that sends each order to one task.

    Both logs may contain superseded rows; only the highest ``version`` and ``position`` are used.
    """

    def build_image_expr(condition: str, cols: Collection[str], name: str) -> str:
        return f"IF({condition}, struct(position, is_removed, {', '.join(cols)}), NULL) AS {name}"

    def build_latest_expr(name: str, sort_col: str) -> str:
        return f"max_by({name}, IF({name} IS NULL, NULL, struct({sort_col}))) AS {name}"

    images = image_log.selectExpr(
        *_LINE_KEY,
        build_image_expr("product_id IS NOT NULL", line_cols, "line"),
        build_image_expr("product_id IS NULL", header_cols, "header"),
    )
    sort_cols = {"old": "version", "line": "line.position", "header": "header.position"}
    header_first_window = (
        "PARTITION BY order_id ORDER BY product_id ROWS UNBOUNDED PRECEDING"
    )
    joined_df = (
        _pack_into_struct(fact_log, [*_LINE_KEY, "version"], "old")
        .unionByName(images, allowMissingColumns=True)
        .repartition("order_id")
        .groupBy(*_LINE_KEY)
        .agg(
            *(
                F.expr(build_latest_expr(name, sort_col))
                for name, sort_col in sort_cols.items()
            )
        )
        .withColumn("header", F.expr(f"first(header) OVER ({header_first_window})"))
        .filter("old IS NOT NULL OR line IS NOT NULL")
    )
    return _select_changed_rows(joined_df, header_cols, line_cols)


def _select_changed_rows(
    joined_df: DataFrame, header_cols: Collection[str], line_cols: Collection[str]
) -> DataFrame:
    """Compute the delta from each ``old`` fact row and its ``line`` and ``header`` images."""
    stored_cols = joined_df.schema["old"].dataType.names
    line_changed = "line.position IS DISTINCT FROM old.line_position"
    header_changed = "header.position IS DISTINCT FROM old.header_position"
    upsert_exprs = {
        **{name: f"header.{name}" for name in header_cols},
        **{name: f"IF(line IS NULL, old.{name}, line.{name})" for name in line_cols},
        "line_position": "line.position",
        "header_position": "header.position",
        "is_deleted": "0",
        "cause": f"IF({line_changed}, 'line', 'header')",
    }
    delete_exprs = {
        **{name: f"old.{name}" for name in stored_cols},
        "is_deleted": "1",
        "cause": "IF(line.is_removed, 'line', 'header')",
    }
    select_exprs = [
        f"IF(live, {upsert_exprs.get(name, 'NULL')}, {delete_exprs.get(name, 'NULL')}) AS {name}"
        for name in {**upsert_exprs, **delete_exprs}
    ]
    return (
        joined_df.selectExpr(
            "*", "line.is_removed IS NOT TRUE AND header.is_removed IS FALSE AS live"
        )
        .filter(f"IF(live, {line_changed} OR {header_changed}, old.is_deleted = 0)")
        .selectExpr(*_LINE_KEY, *select_exprs)
    )
