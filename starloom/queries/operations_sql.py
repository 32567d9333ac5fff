"""DuckDB reference SQL for the queries in ``operations``."""

from starloom.queries.shared_sql import (
    EVENTS,
    LINE_TOTAL,
    LIVE_VERSIONS,
    MESSAGES,
    latest_rows_sql,
)

LINES_BY_HOUR = f"""
SELECT hour, count(*) AS line_count, (sum(count(*)) OVER (ORDER BY hour))::BIGINT AS running_lines,
       max(inserted_at) AS last_ingest
FROM (SELECT *, date_trunc('hour', inserted_at) AS hour FROM {LIVE_VERSIONS}) GROUP BY hour
"""

RECENT_INGEST = f"""
WITH spans AS (
    SELECT unnest(['1h', '5m']) AS span,
           max(inserted_at) - unnest([INTERVAL 1 HOUR, INTERVAL 5 MINUTE]) AS edge
    FROM fact_versions HAVING count(*) > 0)
SELECT span, minute, sum(line)::BIGINT AS line_count,
       (sum(sum(line)) OVER (PARTITION BY span ORDER BY minute))::BIGINT AS running_lines
FROM (SELECT span, date_trunc('minute', edge) AS minute, 0 AS line FROM spans
      UNION ALL
      SELECT span, date_trunc('minute', inserted_at), 1
      FROM spans JOIN {LIVE_VERSIONS} ON inserted_at >= edge)
GROUP BY span, minute
"""

LINES_PER_MINUTE = f"""
WITH day AS (SELECT max(inserted_at) - INTERVAL 24 HOUR AS edge FROM fact_versions)
SELECT date_trunc('minute', moment) AS minute, sum(line)::BIGINT AS rows_ingested
FROM (SELECT unnest(range(edge, edge + INTERVAL 24 HOUR, INTERVAL 1 MINUTE)) AS moment, 0 AS line
      FROM day
      UNION ALL
      SELECT inserted_at, 1 FROM {LIVE_VERSIONS} WHERE inserted_at >= (FROM day))
GROUP BY 1
"""

LATEST_LINES = f"""
SELECT (row_number() OVER (ORDER BY inserted_at DESC, write_no DESC))::INT AS position, order_id,
       product_id, product_name, quantity::INT AS quantity, line_total, ship_country, inserted_at
FROM (SELECT *, {LINE_TOTAL} AS line_total FROM {LIVE_VERSIONS})
LEFT JOIN {latest_rows_sql("src_products", "product_id")} USING (product_id)
ORDER BY 1 LIMIT 20
"""

EVENTS_BY_TABLE = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, source_table))::INT AS position, source_table,
       count(*) AS events
FROM {EVENTS} WHERE source_table IS NOT NULL GROUP BY source_table ORDER BY 1 LIMIT 5
"""

RECENT_EVENTS = f"""
SELECT (row_number() OVER (
            ORDER BY (event_ts, received_at, offset_no, partition_no, topic) DESC
       ))::INT AS position,
       event_ts, source_table, op, order_id, product_id, lsn, latency_ms
FROM {EVENTS} ORDER BY 1 LIMIT 100
"""


def _recent_events_cte(lookback: str) -> str:
    return f"""
        WITH seen AS {EVENTS},
        taken AS (FROM seen WHERE event_ts >= (SELECT max(event_ts) FROM seen) - INTERVAL {lookback}),
        minutes AS (
            SELECT unnest(generate_series(
                max(seen.minute) - INTERVAL {lookback}, max(seen.minute), INTERVAL 1 MINUTE)) AS minute
            FROM seen)"""


LATENCY_LAST_HOUR = f"""{_recent_events_cte("1 HOUR")}
SELECT minute, count(event_ts) AS events, avg(latency_ms) AS avg_latency_ms
FROM minutes LEFT JOIN taken USING (minute) GROUP BY minute
"""

OPERATIONS_LAST_DAY = f"""{_recent_events_cte("24 HOUR")}
SELECT op, minute, count(event_ts) AS events
FROM (SELECT minute, unnest((SELECT max(DISTINCT op, 5) FROM seen)) AS op FROM minutes)
LEFT JOIN taken USING (op, minute) GROUP BY op, minute
"""

ERRORS_BY_TOPIC = f"""
SELECT topic, count(*) AS records, count(*) FILTER (doc IS NULL) AS skipped,
       count(*) FILTER (failed) AS errors, records - skipped - errors AS successes,
       max(received_at) FILTER (failed) AS last_error_at
FROM (SELECT *, reason NOT IN ('undecodable', 'unknown_table') AS failed FROM {MESSAGES})
GROUP BY topic
"""

DELIVERY_AUDIT = f"""
SELECT topic, partition_no,
       (SELECT count(*) FROM cdc_messages d
        WHERE d.topic = m.topic AND d.partition_no = m.partition_no) AS deliveries,
       count(*) AS records, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
       next_offset - first_offset - records AS missing_offsets,
       max(lsn) FILTER (has_lsn) AS greatest_lsn,
       count(*) FILTER (has_lsn AND lsn < earlier_lsn) AS stale_records
FROM (SELECT *, max(lsn) FILTER (has_lsn) OVER (
                    PARTITION BY topic, partition_no ORDER BY offset_no) AS earlier_lsn
      FROM {MESSAGES}) m
GROUP BY topic, partition_no
"""

SORTED_LATENCIES_BY_HOUR = f"""
SELECT date_trunc('hour', event_ts) AS hour, list(latency_ms ORDER BY latency_ms) AS latencies
FROM {EVENTS} GROUP BY 1
"""

# The percentiles are approximate, so they are validated against these exact sorted latencies.
EXACT_LATENCIES = f"""
SELECT date_trunc('hour', event_ts), list_sort(list(latency_ms)) FROM {EVENTS} GROUP BY 1 ORDER BY 1
"""
