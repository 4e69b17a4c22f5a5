"""Reference SQL (DuckDB dialect) for the topic jobs, over views named like
the input tables (record_topic, record_fields, legacy_chat_rows). Tests run
these next to the Spark jobs and compare results; the SQL shares no code
with the jobs, only the rules."""

# Judged messages: every message with its decoded text, claimed type, id
# and reject reason, tested in order.
JUDGED_MESSAGES_CTE = r"""
msg AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM record_topic
), dec AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM msg
), dec2 AS (
  SELECT *, CASE WHEN is_obj THEN json_keys(j) END AS keys FROM dec
), chk AS (
  SELECT *,
    is_obj AND coalesce(list_bool_and(list_transform(keys,
        lambda k: json_type(j, '$."' || k || '"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))), true) AS ok,
    CASE WHEN is_obj THEN json_extract_string(j, '$.table') END AS claimed_type
  FROM dec2
), spec AS (
  SELECT record_type, list(field_name) AS names FROM record_fields GROUP BY record_type
), judged AS (
  SELECT c.*, s.names,
    CASE
      WHEN NOT c.ok THEN 'bad_json'
      WHEN s.names IS NULL THEN 'unknown_type'
      WHEN len(list_filter(c.keys, lambda k: NOT list_contains(s.names, k))) > 0 THEN 'unknown_field'
      WHEN len(list_filter(s.names, lambda k: NOT list_contains(c.keys, k))) > 0 THEN 'missing_field'
      WHEN NOT coalesce(regexp_full_match(json_extract_string(j, '$.longitude'),
             '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*'), false)
        OR NOT coalesce(regexp_full_match(json_extract_string(j, '$.latitude'),
             '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*'), false)
        THEN 'bad_value'
      WHEN NOT coalesce(regexp_full_match(json_extract_string(j, '$.collect_time'), '[+-]?[0-9]+'), false)
        OR TRY_CAST(json_extract_string(j, '$.collect_time') AS HUGEINT) NOT BETWEEN -62135625600 AND 253402271999
        THEN 'bad_event_time'
    END AS reject_reason,
    CASE WHEN s.names IS NOT NULL AND c.ok THEN c.claimed_type END AS record_type,
    CASE WHEN is_obj THEN json_extract_string(j, '$.id') END AS id
  FROM chk c LEFT JOIN spec s ON s.record_type = c.claimed_type
)"""


def _long(field: str) -> str:
    t = f"json_extract_string(j, '$.{field}')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END AS {field}"


# Accepted records of topic `records`, typed; then one per id.
RECORDS_CTE = JUDGED_MESSAGES_CTE + r""",
records AS (
  SELECT topic, "partition", "offset", "timestamp", record_type, id,
    CAST(json_extract_string(j, '$.collect_time') AS BIGINT) AS collect_time,
    CAST(DATE '1970-01-01' + CAST(floor((CAST(json_extract_string(j, '$.collect_time') AS BIGINT) + 28800) / 86400) AS INTEGER) AS DATE) AS collect_date,
    json_extract_string(j, '$.imei') AS imei,
    json_extract_string(j, '$.imsi') AS imsi,
    TRY_CAST(trim(json_extract_string(j, '$.longitude')) AS DOUBLE) AS longitude,
    TRY_CAST(trim(json_extract_string(j, '$.latitude')) AS DOUBLE) AS latitude,
    json_extract_string(j, '$.phone_mac') AS phone_mac,
    json_extract_string(j, '$.device_mac') AS device_mac,
    json_extract_string(j, '$.device_number') AS device_number,
    json_extract_string(j, '$.mail_type') AS mail_type,
    """ + ",\n    ".join(_long(f) for f in ("rksj", "message_time", "send_time", "accept_time")) + r"""
  FROM judged WHERE reject_reason IS NULL AND topic = 'records'
), uniq AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
)"""

LOAD_TOPIC_TO_TABLES_SQL = "WITH " + JUDGED_MESSAGES_CTE + r"""
SELECT topic, "partition", "offset", record_type, id,
  CASE WHEN reject_reason IS NULL THEN CAST(DATE '1970-01-01' + CAST(floor((CAST(json_extract_string(j, '$.collect_time') AS BIGINT) + 28800) / 86400) AS INTEGER) AS DATE) END AS collect_date,
  reject_reason
FROM judged WHERE topic = 'records'"""

REJECT_SUMMARY_SQL = "WITH " + JUDGED_MESSAGES_CTE + r"""
SELECT topic, CAST(timezone('UTC', "timestamp") + INTERVAL 8 HOUR AS DATE) AS arrival_date, reject_reason,
       claimed_type, count(*) AS messages
FROM judged WHERE reject_reason IS NOT NULL GROUP BY ALL"""

DISTINCT_COLLECT_DATES_SQL = "WITH " + RECORDS_CTE + r"""
SELECT record_type, list(DISTINCT strftime(collect_date, '%Y%m%d') ORDER BY strftime(collect_date, '%Y%m%d')) AS dates
FROM records GROUP BY record_type"""

DAILY_PARTITION_MANIFEST_SQL = "WITH " + RECORDS_CTE + r"""
SELECT record_type, year(collect_date) AS year, month(collect_date) AS month, day(collect_date) AS day,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(collect_time) AS min_collect_time,
  max(collect_time) AS max_collect_time, max(rksj) AS max_rksj,
  count(*) FILTER (WHERE rksj - collect_time > 86400) AS late_rows
FROM records GROUP BY ALL"""

HOURLY_VOLUME_BY_TYPE_SQL = "WITH " + RECORDS_CTE + r"""
SELECT record_type, strftime(make_timestamp((collect_time + 28800) * 1000000), '%Y-%m-%d %H') AS hour,
  count(*) AS records, count(DISTINCT device_mac) AS devices
FROM uniq GROUP BY ALL"""

DEVICE_DAILY_ACTIVITY_SQL = "WITH " + RECORDS_CTE + r"""
SELECT device_mac, collect_date AS day, count(*) AS records,
  count(*) FILTER (WHERE record_type = 'wechat') AS wechat,
  count(*) FILTER (WHERE record_type = 'qq') AS qq,
  count(*) FILTER (WHERE record_type = 'mail') AS mail
FROM uniq GROUP BY ALL"""

DISTINCT_PHONES_PER_DEVICE_DAY_SQL = "WITH " + RECORDS_CTE + r"""
SELECT device_mac, collect_date AS day,
  count(DISTINCT CASE WHEN phone_mac <> '' THEN replace(lower(phone_mac), ':', '-') END) AS phones,
  count(*) AS records
FROM uniq GROUP BY ALL"""

TOP_DEVICES_BY_VOLUME_SQL = "WITH " + RECORDS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, device_mac) AS INTEGER) AS rank, device_mac, count(*) AS records
FROM uniq GROUP BY device_mac ORDER BY rank LIMIT 10"""

DEVICE_SILENCE_GAPS_SQL = "WITH " + RECORDS_CTE + r""",
t AS (SELECT DISTINCT device_mac, collect_time FROM uniq),
p AS (SELECT device_mac, lag(collect_time) OVER (PARTITION BY device_mac ORDER BY collect_time) AS gap_start,
             collect_time AS gap_end FROM t)
SELECT device_mac, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND gap_end - gap_start > 21600"""

DEVICE_SILENCE_GAPS_WITH_CALENDAR_SQL = "WITH " + RECORDS_CTE + r""",
b AS (SELECT min(collect_time) AS data_start, max(collect_time) AS data_end FROM uniq),
t AS (SELECT DISTINCT device_mac, collect_time FROM uniq),
p AS (SELECT device_mac, collect_time, lag(collect_time) OVER w AS earlier, lead(collect_time) OVER w AS later
      FROM t WINDOW w AS (PARTITION BY device_mac ORDER BY collect_time)),
g AS (SELECT device_mac, CASE WHEN earlier IS NULL THEN 'leading' ELSE 'inner' END AS kind,
             coalesce(earlier, data_start) AS gap_start, collect_time AS gap_end FROM p, b
      UNION ALL
      SELECT device_mac, 'trailing', collect_time, data_end FROM p, b WHERE later IS NULL)
SELECT device_mac, kind, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM g WHERE gap_end - gap_start > 21600"""

DEVICE_FIRST_LAST_SEEN_SQL = "WITH " + RECORDS_CTE + r"""
SELECT device_mac, min(collect_time) AS first_seen, max(collect_time) AS last_seen, count(*) AS records,
  count(DISTINCT collect_date) AS active_days, count(DISTINCT device_number) AS device_numbers
FROM uniq GROUP BY device_mac"""

DEVICE_ACTIVITY_SESSIONS_SQL = "WITH " + RECORDS_CTE + r""",
o AS (SELECT device_mac, collect_time,
        CASE WHEN collect_time - lag(collect_time) OVER (PARTITION BY device_mac ORDER BY collect_time) <= 1800
             THEN 0 ELSE 1 END AS new FROM uniq),
s AS (SELECT *, sum(new) OVER (PARTITION BY device_mac ORDER BY collect_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o)
SELECT device_mac, min(collect_time) AS session_start, max(collect_time) AS session_end, count(*) AS records
FROM s GROUP BY device_mac, session"""

MAIL_TYPE_DAILY_COUNTS_SQL = "WITH " + RECORDS_CTE + r"""
SELECT collect_date AS day, lower(regexp_replace(mail_type, '^\s+|\s+$', '', 'g')) AS mail_type, count(*) AS records
FROM uniq WHERE record_type = 'mail' GROUP BY ALL"""

DEVICE_NUMBER_CONFLICTS_SQL = "WITH " + RECORDS_CTE + r""",
n AS (SELECT device_mac, device_number, count(*) AS c FROM uniq GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY device_mac ORDER BY c DESC, device_number) AS rn,
             count(*) OVER (PARTITION BY device_mac) AS numbers, sum(c) OVER (PARTITION BY device_mac) AS total FROM n)
SELECT device_mac, numbers, device_number AS main_number, c / total AS main_share
FROM r WHERE rn = 1 AND numbers >= 2"""

TOPIC_PARTITION_BALANCE_SQL = r"""
WITH p AS (
  SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
    coalesce(sum(octet_length(value)), 0) AS value_bytes
  FROM record_topic GROUP BY topic, "partition")
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM p"""

NEW_PHONES_PER_DAY_SQL = "WITH " + RECORDS_CTE + r""",
p AS (SELECT DISTINCT replace(lower(phone_mac), ':', '-') AS phone, collect_date AS day FROM uniq WHERE phone_mac <> ''),
f AS (SELECT phone, min(day) AS first_day FROM p GROUP BY phone)
SELECT day, count(*) AS phones, count(*) FILTER (WHERE day = first_day) AS new_phones
FROM p JOIN f USING (phone) GROUP BY day"""

DEDUPE_TOPIC_RECORDS_SQL = "WITH " + RECORDS_CTE + r"""
SELECT id, arg_min(record_type, ("partition", "offset")) AS record_type,
  min({'p': "partition", 'o': "offset"}).p AS "partition", min({'p': "partition", 'o': "offset"}).o AS "offset",
  arg_min(collect_date, ("partition", "offset")) AS collect_date, count(*) AS copies
FROM records GROUP BY id"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + RECORDS_CTE + r""",
a AS (SELECT record_type, collect_date,
        CAST(DATE '1970-01-01' + CAST(floor((rksj + 28800) / 86400) AS INTEGER) AS DATE) AS arrival_date
      FROM uniq WHERE rksj IS NOT NULL)
SELECT record_type, collect_date, arrival_date, CAST(arrival_date - collect_date AS INTEGER) AS days_late, count(*) AS records
FROM a WHERE arrival_date > collect_date GROUP BY ALL"""

EVENT_TIME_CONSISTENCY_SQL = "WITH " + RECORDS_CTE + r""",
v AS (
  SELECT record_type, 'message_time' AS time_field, message_time AS v, collect_time FROM uniq WHERE record_type IN ('wechat', 'qq')
  UNION ALL SELECT record_type, 'send_time', send_time, collect_time FROM uniq WHERE record_type = 'mail'
  UNION ALL SELECT record_type, 'accept_time', accept_time, collect_time FROM uniq WHERE record_type = 'mail')
SELECT record_type, time_field, count(*) AS records, count(*) FILTER (WHERE v IS NULL) AS null_values,
  count(*) FILTER (WHERE v > collect_time) AS after_collect, count(*) FILTER (WHERE v < collect_time - 86400) AS day_before,
  max(v - collect_time) AS max_ahead
FROM v GROUP BY ALL"""

COORDINATE_QUALITY_REPORT_SQL = "WITH " + RECORDS_CTE + r""",
c AS (SELECT device_mac, (latitude NOT BETWEEN -90 AND 90) OR (longitude NOT BETWEEN -180 AND 180) AS bad,
             latitude = 0 AND longitude = 0 AS zero FROM uniq)
SELECT device_mac, count(*) AS records, count(*) FILTER (WHERE bad) AS out_of_range,
  count(*) FILTER (WHERE zero AND NOT bad) AS zero_point, count(*) FILTER (WHERE NOT bad AND NOT zero) AS valid
FROM c GROUP BY device_mac"""

MAC_FORMAT_AUDIT_SQL = "WITH " + RECORDS_CTE + r""",
v AS (SELECT 'phone_mac' AS field, phone_mac AS value FROM uniq UNION ALL SELECT 'device_mac', device_mac FROM uniq),
c AS (SELECT field, value, CASE
        WHEN value = '' THEN 'empty'
        WHEN regexp_full_match(value, '[0-9a-f]{2}(-[0-9a-f]{2}){5}') THEN 'canonical'
        WHEN regexp_full_match(value, '[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}') THEN 'upper_case'
        WHEN regexp_full_match(value, '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}') THEN 'colon'
        ELSE 'other' END AS format_class FROM v)
SELECT field, format_class, count(*) AS records, count(DISTINCT value) AS distinct_values FROM c GROUP BY ALL"""

IDENTIFIER_FORMAT_AUDIT_SQL = "WITH " + RECORDS_CTE + r""",
v AS (SELECT 'imei' AS field, imei AS value FROM uniq UNION ALL SELECT 'imsi', imsi FROM uniq),
c AS (SELECT field, value, CASE
        WHEN value = '' THEN 'empty'
        WHEN regexp_full_match(value, '0+') THEN 'all_zero'
        WHEN regexp_full_match(value, '[0-9]{15}') THEN 'ok'
        WHEN regexp_full_match(value, '[0-9]+') THEN 'wrong_length'
        ELSE 'other' END AS format_class FROM v)
SELECT field, format_class, count(*) AS records, count(DISTINCT value) AS distinct_values FROM c GROUP BY ALL"""

SCHEMA_DRIFT_REPORT_SQL = "WITH " + JUDGED_MESSAGES_CTE + r""",
t AS (SELECT c.claimed_type AS record_type, c.keys, s.names FROM chk c JOIN spec s ON s.record_type = c.claimed_type
      WHERE c.is_obj),
d AS (SELECT record_type, unnest(list_distinct(list_filter(keys, lambda k: NOT list_contains(names, k)))) AS field, 'extra' AS drift FROM t
      UNION ALL
      SELECT record_type, unnest(list_filter(names, lambda k: NOT list_contains(keys, k))), 'missing' FROM t)
SELECT record_type, field, drift, count(*) AS messages FROM d GROUP BY ALL"""

DEDUPE_LEGACY_ROWS_SQL = r"""
SELECT id, min("table") AS "table", min(part_dir) AS part_dir, min(collect_time) AS collect_time, count(*) AS copies
FROM legacy_chat_rows GROUP BY id"""

COMBINED_DAILY_COUNTS_SQL = "WITH " + RECORDS_CTE + r""",
leg AS (SELECT id, min("table") AS record_type, min(part_dir) AS part_dir FROM legacy_chat_rows GROUP BY id),
legd AS (SELECT id, record_type, make_date(CAST(split_part(part_dir, '/', 2) AS INTEGER),
                CAST(split_part(part_dir, '/', 3) AS INTEGER), CAST(split_part(part_dir, '/', 4) AS INTEGER)) AS day
         FROM leg WHERE id NOT IN (SELECT id FROM uniq WHERE record_type IN ('wechat', 'qq'))),
newd AS (SELECT id, record_type, collect_date AS day FROM uniq WHERE record_type IN ('wechat', 'qq')),
lc AS (SELECT record_type, day, count(*) AS legacy_records FROM legd GROUP BY ALL),
nc AS (SELECT record_type, day, count(*) AS new_records FROM newd GROUP BY ALL)
SELECT record_type, day, coalesce(legacy_records, 0) AS legacy_records, coalesce(new_records, 0) AS new_records,
  coalesce(legacy_records, 0) + coalesce(new_records, 0) AS total
FROM lc FULL JOIN nc USING (record_type, day)"""

UPSERT_RECORDS_BY_ID_SQL = "WITH " + RECORDS_CTE + r"""
SELECT id, arg_max(record_type, ("timestamp", "partition", "offset")) AS record_type,
  arg_max(collect_date, ("timestamp", "partition", "offset")) AS collect_date,
  arg_max("partition", ("timestamp", "partition", "offset")) AS source_partition,
  arg_max("offset", ("timestamp", "partition", "offset")) AS source_offset
FROM records GROUP BY id"""

REDELIVERED_MESSAGES_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              AND json_type(decode(value), '$.id') = 'VARCHAR'
              THEN json_extract_string(decode(value), '$.id') END AS id
  FROM record_topic)
SELECT topic, id, count(*) AS copies, min({'p': "partition", 'o': "offset"}).p AS first_partition,
  min({'p': "partition", 'o': "offset"}).o AS first_offset, min(value) = max(value) AS identical,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM m WHERE id IS NOT NULL GROUP BY topic, id HAVING count(*) >= 2"""

# UTF-16 length: code points plus one more for each character outside the
# basic plane.
KEYWORD_OVERFLOW_REPORT_SQL = "WITH " + RECORDS_CTE.replace(
    "json_extract_string(j, '$.mail_type') AS mail_type,",
    "json_extract_string(j, '$.mail_type') AS mail_type, j AS envelope,") + r""",
tf AS (SELECT record_type, field_name AS field FROM record_fields WHERE search_kind = 'text'),
v AS (SELECT u.record_type, tf.field, json_extract_string(u.envelope, '$."' || tf.field || '"') AS value
      FROM uniq u JOIN tf ON tf.record_type = u.record_type),
l AS (SELECT record_type, field,
        length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS len FROM v)
SELECT record_type, field, count(*) AS records, count(*) FILTER (WHERE len > 256) AS over_limit,
  CAST(coalesce(max(len), 0) AS INTEGER) AS max_length
FROM l GROUP BY ALL"""
