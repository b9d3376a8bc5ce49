"""Shared expressions and CTEs for the DuckDB report definitions."""

_WHITESPACE_PATTERN = r"[\s\x{b}\x{85}\pZ]+"
ATTACK_TYPE = f"upper(regexp_replace(coalesce(label, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"
IS_ATTACK = f"({ATTACK_TYPE} NOT IN ('BENIGN', 'NORMAL', 'BENIGNO'))"

FLOWS = f"""
flows AS (
    SELECT *, {ATTACK_TYPE} AS attack_type, {IS_ATTACK} AS is_attack,
           if({IS_ATTACK}, 'ATTACK', 'BENIGN') AS class,
           date_trunc('hour', timestamp) AS hour_start, timestamp::DATE AS flow_date
    FROM network_flows)"""

SENSOR_RECORDS = f"""
records AS (
    SELECT * REPLACE (
               try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S',
                                        '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS timestamp),
           {IS_ATTACK} AS is_attack
    FROM sensor_flows)"""

FLOW_COLUMNS = """
flow_columns AS (
    SELECT column_name, data_type, ordinal_position
    FROM information_schema.columns
    WHERE table_name = 'network_flows' AND column_name <> 'row_id')"""

# Unpivot to one row per flow and numeric column. Values are strings to keep large integers exact.
FLOW_NUMBERS = f"""{FLOW_COLUMNS},
numbers AS (
    SELECT row_id, column_name, data_type, ordinal_position, number_text,
           number_text::DOUBLE AS number
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM network_flows)
         UNPIVOT INCLUDE NULLS (number_text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN flow_columns USING (column_name)
    WHERE data_type IN ('BIGINT', 'DOUBLE'))"""

PACKED_NUMBERS = f"""{FLOW_NUMBERS},
packed AS (
    SELECT row_id,
           list(try_cast(number_text AS BIGINT) ORDER BY ordinal_position)
               FILTER (data_type = 'BIGINT') AS bigint_values,
           list(if(isnan(number), NULL, number) ORDER BY ordinal_position)
               FILTER (data_type = 'DOUBLE') AS double_values
    FROM numbers GROUP BY row_id)"""
