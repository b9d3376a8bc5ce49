"""DuckDB definitions of the reports in ``traffic``."""

from flowsieve.plans.shared_sql import FLOWS

TABLE_TIME_SPAN = """
SELECT count(*) AS flows, count(timestamp) AS dated_flows,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM network_flows"""

RAW_LABEL_COUNTS = (
    "SELECT upper(label) AS label, count(*) AS flows FROM network_flows GROUP BY 1"
)

CLASS_BALANCE = f"""
WITH {FLOWS}
SELECT class AS label, count(*) AS flows, count(*) / sum(count(*)) OVER () AS share
FROM flows WHERE timestamp IS NOT NULL GROUP BY class"""

TOP_PORTS = """
WITH ports AS (
    SELECT 'dst_port' AS port_column, dst_port::VARCHAR AS port FROM network_flows
    UNION ALL SELECT 'src_port', src_port FROM network_flows)
SELECT port_column,
       row_number() OVER (PARTITION BY port_column ORDER BY count(*) DESC, port)::INT AS place,
       port, count(*) AS flows
FROM ports WHERE port IS NOT NULL GROUP BY port_column, port QUALIFY place <= 15"""

TOP_PROTOCOLS = """
WITH counts AS (
    SELECT protocol::VARCHAR AS protocol, count(*) AS flows FROM network_flows GROUP BY 1)
SELECT row_number() OVER (ORDER BY flows DESC, protocol NULLS LAST)::INT AS place, protocol, flows
FROM counts QUALIFY place <= 15"""

SENSOR_TOP_VALUES = """
WITH sent AS (
    SELECT sensor, 'protocol' AS column_name, protocol::VARCHAR AS value_text FROM sensor_flows
    UNION ALL
    SELECT sensor, 'source_port', source_port::VARCHAR
    FROM sensor_flows WHERE source_port IS NOT NULL
    UNION ALL
    SELECT sensor, 'destination_port', destination_port::VARCHAR
    FROM sensor_flows WHERE destination_port IS NOT NULL)
SELECT sensor, column_name,
       row_number() OVER (PARTITION BY sensor, column_name
                          ORDER BY count(*) DESC, value_text NULLS LAST)::INT AS place,
       value_text, count(*) AS flows
FROM sent GROUP BY sensor, column_name, value_text QUALIFY place <= 15"""

TOP_PORTS_BY_ATTACK_TYPE = f"""
WITH {FLOWS}
SELECT attack_type,
       row_number() OVER (PARTITION BY attack_type ORDER BY count(*) DESC, dst_port)::INT AS place,
       dst_port, count(*) AS attacks,
       count(*) / sum(count(*)) OVER (PARTITION BY attack_type) AS share
FROM flows WHERE is_attack AND dst_port IS NOT NULL
GROUP BY attack_type, dst_port QUALIFY place <= 15"""

TOP_PORTS_BY_HOST = f"""
WITH {FLOWS}
SELECT dst_ip,
       row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, dst_port)::INT AS place,
       dst_port, count(*) AS flows, count(*) FILTER (is_attack) AS attacks
FROM flows WHERE dst_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY dst_ip, dst_port QUALIFY place <= 15"""

HOST_ATTACK_SUMMARY = f"""
WITH {FLOWS},
main_types AS (
    SELECT dst_ip, attack_type AS main_type FROM flows WHERE is_attack GROUP BY dst_ip, attack_type
    QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, attack_type) = 1)
SELECT dst_ip, count(*) AS flows, count(*) FILTER (is_attack) AS attacks,
       count(DISTINCT src_ip) FILTER (is_attack) AS attack_sources,
       min(timestamp) FILTER (is_attack) AS first_attack,
       max(timestamp) FILTER (is_attack) AS last_attack, main_type
FROM flows LEFT JOIN main_types USING (dst_ip)
WHERE dst_ip IS NOT NULL GROUP BY dst_ip, main_type"""

SOURCE_FILE_AUDIT = """
WITH contents AS (SELECT * EXCLUDE (row_id), count(*) AS copies FROM network_flows GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS flows, sum(copies - 1)::BIGINT AS surplus_copies,
       sum(if(timestamp IS NULL, copies, 0))::BIGINT AS undated,
       sum(if(dst_ip IS NULL, copies, 0))::BIGINT AS unaddressed,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM contents GROUP BY source_file"""

STORED_RATE_CHECK = """
WITH rates AS (
    SELECT source_file, flow_duration, unnest([
        {rate_name: 'flow_byts_s', stored: flow_byts_s,
         amount: totlen_fwd_pkts::DOUBLE + totlen_bwd_pkts},
        {rate_name: 'flow_pkts_s', stored: flow_pkts_s,
         amount: tot_fwd_pkts::DOUBLE + tot_bwd_pkts},
        {rate_name: 'fwd_pkts_s', stored: fwd_pkts_s, amount: tot_fwd_pkts::DOUBLE},
        {rate_name: 'bwd_pkts_s', stored: bwd_pkts_s, amount: tot_bwd_pkts::DOUBLE}
    ], recursive := true) FROM network_flows),
judged AS (
    SELECT source_file, rate_name,
           if(flow_duration > 0, amount / (flow_duration / 1e6), NULL) AS computed,
           CASE WHEN computed IS NULL THEN 'uncheckable'
                WHEN isfinite(stored) AND abs(stored - computed) <= 0.001 + 0.001 * abs(computed)
                THEN 'agreeing' ELSE 'differing' END AS verdict
    FROM rates)
SELECT source_file, rate_name, count(*) FILTER (verdict = 'agreeing') AS agreeing,
       count(*) FILTER (verdict = 'differing') AS differing,
       count(*) FILTER (verdict = 'uncheckable') AS uncheckable
FROM judged GROUP BY source_file, rate_name"""
