"""Reference SQL (DuckDB dialect) for the drop-inventory jobs, over views
drop_files and drop_lines. Tests compare the Spark jobs with it."""

# Lines of `.txt` files judged by the landing rules, in order.
JUDGED_LINES_CTE = r"""
l AS (
  SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]+$') AS filename
  FROM drop_lines WHERE file_path LIKE '%.txt'
), s AS (
  SELECT *, split_part(filename, '_', 1) AS record_type,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS v FROM l
), j AS (
  SELECT *, CASE
    WHEN record_type NOT IN ('wechat', 'mail', 'qq') THEN 'unknown_type'
    WHEN len(v) <> 14 THEN 'field_count'
    WHEN NOT regexp_full_match(v[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
      OR NOT regexp_full_match(v[4], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
      THEN 'bad_value'
    WHEN NOT regexp_full_match(v[8], '[+-]?[0-9]+')
      OR TRY_CAST(v[8] AS HUGEINT) NOT BETWEEN -62135625600 AND 253402271999 THEN 'bad_event_time'
  END AS reject_reason FROM s
)"""

VALIDATE_DROP_FOLDER_SQL = "WITH " + JUDGED_LINES_CTE + r""",
c AS (SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
        count(*) FILTER (WHERE reject_reason = 'unknown_type') AS unknown_type,
        count(*) FILTER (WHERE reject_reason = 'field_count') AS field_count,
        count(*) FILTER (WHERE reject_reason = 'bad_value') AS bad_value,
        count(*) FILTER (WHERE reject_reason = 'bad_event_time') AS bad_event_time
      FROM j GROUP BY file_path)
SELECT f.file_path, regexp_extract(f.file_path, '[^/]+$') AS filename,
  split_part(regexp_extract(f.file_path, '[^/]+$'), '_', 1) AS record_type,
  coalesce(lines, 0) AS lines, coalesce(accepted, 0) AS accepted, coalesce(unknown_type, 0) AS unknown_type,
  coalesce(field_count, 0) AS field_count, coalesce(bad_value, 0) AS bad_value,
  coalesce(bad_event_time, 0) AS bad_event_time
FROM drop_files f LEFT JOIN c USING (file_path) WHERE f.file_path LIKE '%.txt'"""

SITE_DAILY_VOLUME_SQL = "WITH " + JUDGED_LINES_CTE + r"""
SELECT split_part(file_path, '/', 1) AS site,
  CAST(DATE '1970-01-01' + CAST(floor((CAST(v[8] AS BIGINT) + 28800) / 86400) AS INTEGER) AS DATE) AS day,
  count(*) AS lines, count(DISTINCT file_path) AS files
FROM j WHERE reject_reason IS NULL GROUP BY ALL"""

DUPLICATE_LINES_REPORT_SQL = "WITH " + JUDGED_LINES_CTE + r"""
SELECT line, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM j WHERE reject_reason IS NULL GROUP BY line HAVING count(*) >= 2"""

FILE_ARRIVAL_PROFILE_SQL = r"""
SELECT split_part(file_path, '/', 1) AS site,
  strftime(timezone('UTC', modified_at) + INTERVAL 8 HOUR, '%Y-%m-%d %H') AS hour,
  count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
  sum(size_bytes) AS bytes, max(size_bytes) AS max_bytes
FROM drop_files WHERE file_path LIKE '%.txt' GROUP BY ALL"""

IDENTICAL_FILE_GROUPS_SQL = r"""
WITH c AS (
  SELECT f.file_path, string_agg(l.line, chr(10) ORDER BY l.line_no) AS body, count(*) AS n,
         f.line_ending, f.final_newline
  FROM drop_files f JOIN drop_lines l USING (file_path) GROUP BY f.file_path, f.line_ending, f.final_newline),
g AS (SELECT body, n, line_ending, final_newline, min(file_path) AS group_first, count(*) AS group_size
      FROM c GROUP BY ALL HAVING count(*) >= 2)
SELECT c.file_path, g.group_first, g.group_size FROM c JOIN g USING (body, n, line_ending, final_newline)"""
