"""Schema shared by flow meter exports and the flow table."""

from pyspark.sql.types import StructType

# The 85 columns of the flow table, in order, excluding row_id.
METER_COLUMNS = """
    dst_port bigint, protocol bigint, timestamp timestamp_ntz, flow_duration bigint,
    tot_fwd_pkts bigint, tot_bwd_pkts bigint, totlen_fwd_pkts bigint, totlen_bwd_pkts bigint,
    fwd_pkt_len_max bigint, fwd_pkt_len_min bigint, fwd_pkt_len_mean double, fwd_pkt_len_std double,
    bwd_pkt_len_max bigint, bwd_pkt_len_min bigint, bwd_pkt_len_mean double, bwd_pkt_len_std double,
    flow_byts_s double, flow_pkts_s double,
    flow_iat_mean double, flow_iat_std double, flow_iat_max bigint, flow_iat_min bigint,
    fwd_iat_tot bigint,
    fwd_iat_mean double, fwd_iat_std double, fwd_iat_max bigint, fwd_iat_min bigint,
    bwd_iat_tot bigint,
    bwd_iat_mean double, bwd_iat_std double, bwd_iat_max bigint, bwd_iat_min bigint,
    fwd_psh_flags bigint, bwd_psh_flags bigint, fwd_urg_flags bigint, bwd_urg_flags bigint,
    fwd_header_len bigint, bwd_header_len bigint, fwd_pkts_s double, bwd_pkts_s double,
    pkt_len_min bigint, pkt_len_max bigint,
    pkt_len_mean double, pkt_len_std double, pkt_len_var double,
    fin_flag_cnt bigint, syn_flag_cnt bigint, rst_flag_cnt bigint, psh_flag_cnt bigint,
    ack_flag_cnt bigint, urg_flag_cnt bigint, cwe_flag_count bigint, ece_flag_cnt bigint,
    down_up_ratio double, pkt_size_avg double, fwd_seg_size_avg double, bwd_seg_size_avg double,
    fwd_byts_b_avg double, fwd_pkts_b_avg double, fwd_blk_rate_avg double,
    bwd_byts_b_avg double, bwd_pkts_b_avg double, bwd_blk_rate_avg double,
    subflow_fwd_pkts bigint, subflow_fwd_byts bigint,
    subflow_bwd_pkts bigint, subflow_bwd_byts bigint,
    init_fwd_win_byts bigint, init_bwd_win_byts bigint,
    fwd_act_data_pkts bigint, fwd_seg_size_min bigint,
    active_mean double, active_std double, active_max bigint, active_min bigint,
    idle_mean double, idle_std double, idle_max bigint, idle_min bigint,
    label string, source_file string, flow_id string, src_ip string, src_port string, dst_ip string
"""


def meter_schema() -> StructType:
    """Return ``METER_COLUMNS`` as a ``StructType``."""
    return StructType.fromDDL(METER_COLUMNS)
