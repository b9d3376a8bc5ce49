"""Metrics derived from a flow's raw counters."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, nanvl, try_divide, when

MICROSECONDS_PER_SECOND = 1_000_000

# Maps each per-second rate to the counters summed in its numerator.
RATE_COUNTERS = {
    "flow_byts_s": ("totlen_fwd_pkts", "totlen_bwd_pkts"),
    "flow_pkts_s": ("tot_fwd_pkts", "tot_bwd_pkts"),
    "fwd_pkts_s": ("tot_fwd_pkts",),
    "bwd_pkts_s": ("tot_bwd_pkts",),
}


def _sum_counters(*counters: str) -> Column:
    """Sum the counters as doubles to avoid integer overflow."""
    first, *others = (col(counter).cast("double") for counter in counters)
    return sum(others, first)


def compute_rates() -> dict[str, Column]:
    """Compute bytes and packets per second; null if the duration is zero or an input is missing."""
    duration_seconds = col("flow_duration") / MICROSECONDS_PER_SECOND
    return {
        rate: try_divide(_sum_counters(*counters), duration_seconds)
        for rate, counters in RATE_COUNTERS.items()
    }


def compute_packet_length_stats() -> dict[str, Column]:
    """Derive packet-length statistics from per-direction min and max; null if an input is missing."""

    def combine_directions(combine_fn, stat: str) -> Column:
        forward = col(f"fwd_pkt_len_{stat}")
        backward = col(f"bwd_pkt_len_{stat}")
        return when(
            forward.isNotNull() & backward.isNotNull(), combine_fn(forward, backward)
        )

    forward_mean = _sum_counters("fwd_pkt_len_max", "fwd_pkt_len_min") / 2
    backward_mean = _sum_counters("bwd_pkt_len_max", "bwd_pkt_len_min") / 2
    stddev = nanvl("pkt_len_std", lit(None))
    return {
        "fwd_pkt_len_mean": forward_mean,
        "bwd_pkt_len_mean": backward_mean,
        "pkt_len_min": combine_directions(least, "min"),
        "pkt_len_max": combine_directions(greatest, "max"),
        "pkt_len_mean": (forward_mean + backward_mean) / 2,
        "pkt_len_var": stddev * stddev,
    }
