"""DuckDB definitions of the reports in ``preparation``."""

from flowsieve.plans.shared_sql import FLOW_NUMBERS, FLOWS

FLOW_RATES = """
SELECT record_id,
       (totlen_fwd_pkts::DOUBLE + totlen_bwd_pkts) / seconds AS flow_byts_s,
       (tot_fwd_pkts::DOUBLE + tot_bwd_pkts) / seconds AS flow_pkts_s,
       tot_fwd_pkts / seconds AS fwd_pkts_s, tot_bwd_pkts / seconds AS bwd_pkts_s
FROM (SELECT *, nullif(flow_duration, 0) / 1e6 AS seconds FROM sensor_flows)"""

PACKET_LENGTH_STATS = """
SELECT record_id,
       (fwd_pkt_len_max::DOUBLE + fwd_pkt_len_min) / 2 AS fwd_pkt_len_mean,
       (bwd_pkt_len_max::DOUBLE + bwd_pkt_len_min) / 2 AS bwd_pkt_len_mean,
       CASE fwd_pkt_len_min < bwd_pkt_len_min
            WHEN true THEN fwd_pkt_len_min WHEN false THEN bwd_pkt_len_min END AS pkt_len_min,
       CASE fwd_pkt_len_max > bwd_pkt_len_max
            WHEN true THEN fwd_pkt_len_max WHEN false THEN bwd_pkt_len_max END AS pkt_len_max,
       (fwd_pkt_len_mean + bwd_pkt_len_mean) / 2 AS pkt_len_mean,
       if(isnan(pkt_len_std), NULL, pkt_len_std * pkt_len_std) AS pkt_len_var
FROM sensor_flows"""

FEATURE_PROFILE = f"""
WITH {FLOWS}, {FLOW_NUMBERS}
SELECT class AS label, column_name AS feature,
       if(column_name = 'protocol', 'categorical', 'numeric') AS feature_role,
       count(*) - count(number) AS null_count, count(*) FILTER (isnan(number)) AS nan_count,
       count(*) FILTER (isinf(number)) AS infinite_count, count(finite) AS finite_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       if(min_value = max_value, 0, stddev_pop(finite)) AS std_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS finite FROM numbers)
JOIN flows USING (row_id) GROUP BY class, column_name"""

_IMPUTED_NUMBERS = f"""{FLOW_NUMBERS},
filled AS (SELECT * REPLACE (if(isfinite(number), number, 0) AS number) FROM numbers)"""

FEATURE_MATRIX = f"""
WITH {FLOWS}, {_IMPUTED_NUMBERS}
SELECT row_id, any_value(is_attack)::INT AS is_attack,
       list(number ORDER BY ordinal_position) AS features
FROM filled JOIN flows USING (row_id) GROUP BY row_id"""

SCALED_FEATURES = f"""
WITH {_IMPUTED_NUMBERS},
divisors AS (
    SELECT column_name,
           if(column_name = 'protocol' OR min(number) = max(number), 1, stddev_pop(number))
               AS divisor
    FROM filled GROUP BY column_name)
SELECT row_id,
       list(number / divisor ORDER BY column_name = 'protocol', ordinal_position) AS features
FROM filled JOIN divisors USING (column_name) GROUP BY row_id"""
