"""DuckDB reference query for the seasonal baseline, the only ``forecasts`` report that fits no model."""

from flowsieve.plans.trends_sql import TYPE_HOURS

SEASONAL_BASELINE_FORECAST = f"""
WITH {TYPE_HOURS},
changes AS (
    SELECT *,
           attacks - lag(attacks, 24) OVER (PARTITION BY attack_type ORDER BY hour_start) AS change
    FROM type_hours),
steps AS (
    SELECT attack_type, max(hour_start) AS last_hour, avg(change * change) AS variance,
           unnest(generate_series(1, 48))::INT AS step
    FROM changes GROUP BY attack_type HAVING count(*) >= 48)
SELECT steps.attack_type, step, last_hour + to_hours(step) AS hour_start,
       attacks::DOUBLE AS forecast, sqrt(variance * ceil(step / 24)) AS std_error,
       forecast - 1.959963984540054 * std_error AS lower_ci,
       forecast + 1.959963984540054 * std_error AS upper_ci
FROM steps JOIN type_hours ON steps.attack_type = type_hours.attack_type
 AND type_hours.hour_start = last_hour + to_hours((step - 1) % 24 - 23)"""
