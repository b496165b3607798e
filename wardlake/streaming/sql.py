"""DuckDB reference SQL for streaming outputs not already covered by a batch package."""

SENSITIVE_ACCESS_HOURLY = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start,
       user_name, count(*) AS access_count,
       count(*) FILTER (upper(action) IN ('WRITE', 'DELETE')) AS change_count,
       sum(coalesce(row_count, 0))::BIGINT AS rows_touched
FROM access_events
WHERE schema_name IN ('bronze', 'silver')
GROUP BY ALL
"""
