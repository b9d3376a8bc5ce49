"""DuckDB definitions of the reports in ``storage``."""

from flowsieve.plans.deliveries_sql import LOADED_FLOWS
from flowsieve.plans.shared_sql import FLOWS, IS_ATTACK, PACKED_NUMBERS, SENSOR_RECORDS

AUDIT_ROWS = f"""
WITH {FLOWS}, {PACKED_NUMBERS}
SELECT row_id, timestamp, if(is_attack, 'MALICIOUS', 'BENIGN') AS label,
       nullif(source_file, '') AS source_file, nullif(flow_id, '') AS flow_id,
       nullif(src_ip, '') AS src_ip, nullif(src_port, '') AS src_port, nullif(dst_ip, '') AS dst_ip,
       bigint_values, double_values
FROM flows JOIN packed USING (row_id) WHERE timestamp IS NOT NULL ORDER BY row_id LIMIT 50000"""

FLOWS_STORED_PER_DAY = """
SELECT timestamp::DATE AS flow_date, count(*) AS flows, count(DISTINCT source_file) AS source_files,
       sum(tot_fwd_pkts)::BIGINT AS fwd_packets
FROM network_flows GROUP BY 1"""

DAILY_COUNTS_PER_ORIGIN = f"""
WITH {LOADED_FLOWS}, {SENSOR_RECORDS}
SELECT origin, timestamp::DATE AS flow_date, count(*) AS flows,
       count(*) FILTER ({IS_ATTACK}) AS attacks
FROM (SELECT 'stored' AS origin, timestamp, label FROM network_flows
      UNION ALL SELECT 'csv', timestamp, label FROM loaded
      UNION ALL SELECT 'sensor', timestamp, label FROM records)
GROUP BY 1, 2"""
