"""DuckDB reference queries for the reports in ``deliveries``."""

from flowsieve.plans.shared_sql import FLOW_COLUMNS

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_FIELD_PATTERN = r',("(?:[^"]|"")*"?|[^,]*)'


def _split_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || regexp_replace({line}, '\\r$', ''), '{_FIELD_PATTERN}', 1),
        lambda f: if(f LIKE '"%', replace(regexp_replace(f[2:], '"$', ''), '""', '"'), f))"""


def parse_day_first_sql(field: str) -> str:
    """Return a SQL expression that parses a day-first or ISO timestamp."""
    return f"try_strptime({field}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S'])"


# CTEs for the files to load, their header fields, their data lines and each line's populated fields.
CSV_FIELDS = f"""{FLOW_COLUMNS},
files AS (
    SELECT * FROM csv_files
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%' AND header_line IS NOT NULL),
header_names AS (
    SELECT file_id, file_path, generate_subscripts(fields, 1)::INT AS field_number,
           trim(regexp_replace(lower(unnest(fields)), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
    FROM (SELECT *, {_split_fields_sql("ltrim(header_line, chr(65279))")} AS fields FROM files)),
header AS (
    SELECT *, CASE WHEN data_type IS NULL THEN 'unknown'
                   WHEN field_number > min(field_number) OVER (PARTITION BY file_id, column_name)
                   THEN 'repeated' ELSE 'known' END AS fate
    FROM header_names LEFT JOIN flow_columns USING (column_name)),
lines AS (
    SELECT file_id, file_path, line_id, {_split_fields_sql("line_text")} AS fields
    FROM csv_lines JOIN files USING (file_id) WHERE line_text NOT IN ('', chr(13))),
filled AS (
    SELECT * FROM (SELECT file_id, line_id, generate_subscripts(fields, 1) AS field_number,
                          unnest(fields) AS field FROM lines)
    WHERE field NOT IN ('', 'NaN')),
kept AS (SELECT * FROM filled JOIN header USING (file_id, field_number) WHERE fate = 'known')"""

VALIDATED_LINES = f"""{CSV_FIELDS},
unfit AS (
    SELECT line_id, arg_min(column_name, field_number) AS unfit_column FROM kept
    WHERE CASE data_type
        WHEN 'DOUBLE' THEN NOT regexp_full_match(trim(field), '{_DECIMAL_PATTERN}|[+-]?Infinity')
        WHEN 'BIGINT' THEN NOT regexp_full_match(trim(field), '{_DECIMAL_PATTERN}')
             OR try_cast(field AS BIGINT) IS NULL OR try_cast(field AS DOUBLE) % 1 <> 0 END
    GROUP BY line_id),
judged AS (
    SELECT file_id, file_path, line_id,
           CASE WHEN len(fields) > width THEN 'surplus_fields'
                WHEN unfit_column IS NOT NULL THEN 'bad_number' ELSE 'loaded' END AS outcome,
           if(outcome = 'bad_number', unfit_column, NULL) AS bad_column
    FROM lines JOIN (SELECT file_id, count(*) AS width FROM header GROUP BY file_id) USING (file_id)
    LEFT JOIN unfit USING (line_id))"""

# CTEs for the ingested rows, limited to the columns used by the load summaries.
LOADED_FLOWS = f"""{VALIDATED_LINES},
loaded AS (
    SELECT line_id, any_value(sound.file_path) AS source_file,
           {parse_day_first_sql("any_value(field) FILTER (column_name = 'timestamp')")} AS timestamp,
           any_value(field) FILTER (column_name = 'label') AS label,
           (any_value(field) FILTER (column_name = 'tot_fwd_pkts'))::BIGINT AS tot_fwd_pkts
    FROM (SELECT * FROM judged
          QUALIFY bool_and(outcome = 'loaded') OVER (PARTITION BY file_id)) sound
    LEFT JOIN kept USING (line_id) GROUP BY line_id)"""

CSV_FILE_STATUS = f"""
WITH {VALIDATED_LINES},
counts AS (
    SELECT csv_files.file_path, count(line_id) AS all_lines,
           count(*) FILTER (outcome <> 'loaded') AS spoilt_lines,
           csv_files.file_path LIKE '%.csv' AND csv_files.file_path NOT LIKE '%/%' AS wanted,
           CASE WHEN any_value(header_line) IS NULL THEN 'no_header'
                WHEN spoilt_lines > 0 THEN 'bad_lines' END AS fault
    FROM csv_files LEFT JOIN judged USING (file_id) GROUP BY csv_files.file_path)
SELECT file_path,
       CASE WHEN NOT wanted THEN 'ignored' WHEN fault IS NULL THEN 'loaded' ELSE 'failed' END
           AS status,
       if(wanted, fault, NULL) AS reason, if(wanted, all_lines, NULL) AS data_lines,
       if(wanted, spoilt_lines, NULL) AS bad_lines
FROM counts"""

CSV_SCHEMA_DRIFT = f"""
WITH {CSV_FIELDS}
SELECT file_path, field_number, column_name, fate, count(field) AS filled,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')
                          AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '{_DECIMAL_PATTERN}|[+-]?Infinity')) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM header LEFT JOIN filled USING (file_id, field_number)
GROUP BY file_path, field_number, column_name, fate"""

CSV_TIMESTAMP_REPORT = f"""
WITH {CSV_FIELDS},
times AS (
    SELECT line_id, field, {parse_day_first_sql("field")} AS seen FROM kept WHERE column_name = 'timestamp')
SELECT file_path, count(seen) AS parsed, count(*) - count(field) AS missing,
       count(field) - count(seen) AS unreadable, min(seen) AS first_seen, max(seen) AS last_seen
FROM lines LEFT JOIN times USING (line_id) GROUP BY file_path"""
