"""Reference SQL (DuckDB) for the final results of the streaming jobs: once
the input is drained, each equals a batch query over the topic table."""

from .topic_jobs_sql import JUDGED_MESSAGES_CTE, RECORDS_CTE, LOAD_TOPIC_TO_TABLES_SQL

LOAD_TOPIC_STREAM_SQL = LOAD_TOPIC_TO_TABLES_SQL

DEBUG_TOPIC_MONITOR_SQL = r"""
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM record_topic WHERE topic = 'records' GROUP BY ALL"""

STREAM_TYPE_COUNTS_WINDOWED_SQL = "WITH " + RECORDS_CTE + r"""
SELECT record_type, CAST(floor(collect_time / 600) * 600 AS BIGINT) AS window_start,
  CAST(floor(collect_time / 600) * 600 + 600 AS BIGINT) AS window_end, count(*) AS records
FROM records GROUP BY ALL"""

STREAM_REJECT_MONITOR_SQL = "WITH " + JUDGED_MESSAGES_CTE + r"""
SELECT reject_reason, count(*) AS messages FROM judged
WHERE topic = 'records' AND reject_reason IS NOT NULL GROUP BY ALL"""

STREAM_DEVICE_DAILY_ACTIVITY_SQL = "WITH " + RECORDS_CTE + r"""
SELECT device_mac, collect_date AS day, count(*) AS records,
  count(*) FILTER (WHERE record_type = 'wechat') AS wechat,
  count(*) FILTER (WHERE record_type = 'qq') AS qq,
  count(*) FILTER (WHERE record_type = 'mail') AS mail
FROM records GROUP BY ALL"""

STREAM_DEDUPE_TOPIC_SQL = "WITH " + RECORDS_CTE + r"""
SELECT id, record_type, collect_date, "timestamp" FROM records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1"""
