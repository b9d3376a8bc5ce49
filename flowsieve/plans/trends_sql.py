"""DuckDB definitions of the reports in ``trends``."""

from flowsieve.plans.shared_sql import FLOWS, SENSOR_RECORDS

_HOURS = """
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM flows)"""

_DAYS = """
days AS (SELECT unnest(generate_series(min(flow_date), max(flow_date), INTERVAL 1 DAY))::DATE
                AS flow_date FROM flows)"""

TYPE_HOURS = f"""{FLOWS}, {_HOURS},
type_hours AS (
    SELECT attack_type, hour_start, count(row_id) AS attacks
    FROM (SELECT attack_type, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
          FROM flows WHERE is_attack AND timestamp IS NOT NULL GROUP BY attack_type)
    LEFT JOIN flows USING (attack_type, hour_start) GROUP BY attack_type, hour_start)"""

ATTACKS_PER_HOUR = f"""
WITH {FLOWS}, {_HOURS}
SELECT hour_start, count(*) FILTER (is_attack) AS attacks
FROM hours LEFT JOIN flows USING (hour_start) GROUP BY hour_start"""

ATTACKS_PER_BUCKET = f"""
WITH {FLOWS},
bucketed AS (
    SELECT width_minutes, is_attack,
           time_bucket(to_minutes(width_minutes), timestamp, min(flow_date) OVER ()::TIMESTAMP)
               AS bucket_start
    FROM (SELECT *, unnest([15, 50, 360]) AS width_minutes FROM flows)),
buckets AS (
    SELECT width_minutes,
           unnest(generate_series(min(bucket_start), max(bucket_start), to_minutes(width_minutes)))
               AS bucket_start
    FROM bucketed GROUP BY width_minutes)
SELECT width_minutes, bucket_start, count(*) FILTER (is_attack) AS attacks
FROM buckets LEFT JOIN bucketed USING (width_minutes, bucket_start) GROUP BY 1, 2"""

ATTACKS_PER_PERIOD = f"""
WITH {FLOWS}, {_DAYS}
SELECT grain, date_trunc(grain, flow_date)::DATE AS period_start,
       count(row_id) AS flows, count(*) FILTER (is_attack) AS attacks
FROM (SELECT flow_date, unnest(['day', 'week', 'month']) AS grain FROM days)
LEFT JOIN flows USING (flow_date) GROUP BY 1, 2"""

ATTACKS_PER_HOUR_BY_TYPE = f"WITH {TYPE_HOURS} SELECT * FROM type_hours"

ATTACKS_PER_DAY_BY_HOST = f"""
WITH {FLOWS}, {_DAYS}
SELECT dst_ip, flow_date, count(row_id) AS flows, count(*) FILTER (is_attack) AS attacks
FROM (SELECT dst_ip, unnest((SELECT list(flow_date) FROM days)) AS flow_date
      FROM flows WHERE is_attack AND timestamp IS NOT NULL AND dst_ip IS NOT NULL GROUP BY dst_ip)
LEFT JOIN flows USING (dst_ip, flow_date) GROUP BY dst_ip, flow_date"""

SENSOR_ATTACKS_PER_HOUR = f"""
WITH {SENSOR_RECORDS},
flows AS (SELECT DISTINCT record_id, sensor, is_attack, date_trunc('hour', timestamp) AS hour_start
          FROM records WHERE year(timestamp) >= 2000), {_HOURS}
SELECT sensor, hour_start, count(record_id) AS flows, count(*) FILTER (is_attack) AS attacks
FROM (SELECT sensor, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
      FROM flows GROUP BY sensor)
LEFT JOIN flows USING (sensor, hour_start) GROUP BY sensor, hour_start"""

ATTACK_DAILY_CYCLE = f"""
WITH {TYPE_HOURS}
SELECT attack_type, hour(hour_start)::INT AS hour_of_day, count(*) AS hour_count,
       avg(attacks) AS mean_attacks, stddev_pop(attacks) AS std_attacks, max(attacks) AS max_attacks
FROM type_hours GROUP BY 1, 2"""

ATTACK_SPIKE_DAYS = f"""
WITH {TYPE_HOURS},
type_days AS (
    SELECT attack_type, hour_start::DATE AS flow_date, sum(attacks)::BIGINT AS day_attacks,
           first(hour_start ORDER BY attacks DESC, hour_start) AS peak_hour,
           max(attacks) AS peak_attacks
    FROM type_hours GROUP BY 1, 2)
SELECT attack_type, flow_date, day_attacks AS attacks,
       median(day_attacks::DOUBLE) OVER (PARTITION BY attack_type) AS median_attacks,
       peak_hour, peak_attacks
FROM type_days QUALIFY day_attacks > 2 * median_attacks"""

FORECASTABLE_SERIES = f"""
WITH {FLOWS}
SELECT dst_port, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       date_diff('hour', first_hour, last_hour) + 1 AS hour_count,
       count(DISTINCT hour_start) FILTER (is_attack) AS attack_hours,
       count(*) FILTER (is_attack) AS attacks, hour_count >= 48 AS forecastable
FROM flows WHERE timestamp IS NOT NULL AND dst_port IS NOT NULL
GROUP BY dst_port HAVING bool_or(is_attack)"""
