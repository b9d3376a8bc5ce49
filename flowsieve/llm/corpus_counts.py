"""Compute corpus-wide counts for the keys in each block of a corpus.

The global count table grows with the corpus and is never collected in one place. It is
range-partitioned by key into about as many shards as there are blocks. Each block sends each shard
one compressed request with its sorted keys and local counts; the shard sums the counts and responds
to each request with the totals.

No task exchanges more than ``fan_out`` requests. With more blocks than that, intermediate combiners
first merge the requests of ``fan_out`` senders (tree aggregation), so even a hot key present in
every block cannot overload a shard.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, floor

from flowsieve.llm.arrays import lengths_to_offsets
from flowsieve.llm.texts import arrow_schema

KEY_SPACE_SIZE = 1 << 63
FAN_OUT = 8_192

REQUEST_SCHEMA = "sender bigint, shard bigint, key_gaps binary, counts binary"
RESPONSE_SCHEMA = (
    "sender bigint, shard bigint, totals binary, odd_keys bigint, odd_total bigint"
)


class CorpusTotals(NamedTuple):
    """Corpus-wide counts for one block's keys, in request order.

    Also holds the corpus-wide number of odd keys with a nonzero count, and the sum of their counts.
    """

    counts: np.ndarray
    odd_keys: int
    odd_total: int


def count_in_corpus(
    blocks: GroupedData,
    num_blocks: int,
    count_block_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    fan_out: int = FAN_OUT,
) -> GroupedData:
    """Return each block's responses, to cogroup with ``blocks`` and pass to ``read_responses``.

    ``blocks`` must be grouped by a bigint below ``num_blocks``. ``count_block_keys`` returns a
    block's distinct keys (unsigned, ascending and below ``KEY_SPACE_SIZE``) and their local counts,
    which may be 0.
    """
    levels = 1
    while fan_out**levels < num_blocks:
        levels += 1
    branch_factor = math.ceil(num_blocks ** (1 / levels))
    shard_width = -(-KEY_SPACE_SIZE // branch_factor**levels) * branch_factor ** (
        levels - 1
    )
    request_schema = arrow_schema(REQUEST_SCHEMA)

    def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(
            _split_by_shard(
                *count_block_keys(rows),
                group_key[0].as_py(),
                0,
                branch_factor,
                shard_width,
            ),
            schema=request_schema,
        )

    return _build_responses(
        blocks.applyInArrow(build_requests, REQUEST_SCHEMA),
        branch_factor,
        shard_width,
        levels,
    ).groupBy("sender")


def read_responses(responses: pa.Table) -> CorpusTotals:
    """Decode and combine the responses from all shards to one sender."""
    responses = responses.sort_by("shard")
    counts = np.concatenate(
        [_decompress_integers(totals) for totals in responses["totals"]]
    ).view(np.int64)
    return CorpusTotals(
        counts,
        *(sum(responses[name].to_pylist()) for name in ("odd_keys", "odd_total")),
    )


def _build_responses(
    requests: DataFrame, fan_out: int, shard_width: int, levels: int
) -> DataFrame:
    """Build one response per request, where each shard spans ``shard_width`` keys."""
    request_schema = arrow_schema(REQUEST_SCHEMA)
    response_schema = arrow_schema(RESPONSE_SCHEMA)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys, counts, key_positions = _merge_counts(shard_requests)
        odd_key_counts = counts[keys & 1 == 1]
        totals = CorpusTotals(
            counts, np.count_nonzero(odd_key_counts), odd_key_counts.sum()
        )
        return pa.table(
            _build_response_columns(shard_requests, key_positions, totals),
            schema=response_schema,
        )

    def combine_requests(group_key: tuple, shard_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_counts(shard_requests)
        sender_group, shard = (value.as_py() for value in group_key)
        return pa.table(
            _split_by_shard(
                keys, counts, sender_group, shard, fan_out, shard_width // fan_out
            ),
            schema=request_schema,
        )

    def route_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, key_positions = _merge_counts(shard_requests)
        return pa.table(
            _build_response_columns(
                shard_requests, key_positions, read_responses(responses)
            ),
            schema=response_schema,
        )

    if levels == 1:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, RESPONSE_SCHEMA)
    grouped_requests = requests.withColumn(
        "crew", floor(col("sender") / fan_out)
    ).groupBy("crew", "shard")
    responses = _build_responses(
        grouped_requests.applyInArrow(combine_requests, REQUEST_SCHEMA),
        fan_out,
        shard_width // fan_out,
        levels - 1,
    )
    responses = responses.withColumn("parent", floor(col("shard") / fan_out))
    return grouped_requests.cogroup(responses.groupBy("sender", "parent")).applyInArrow(
        route_responses, RESPONSE_SCHEMA
    )


def _split_by_shard(
    keys: np.ndarray,
    counts: np.ndarray,
    sender: int,
    parent_shard: int,
    fan_out: int,
    shard_width: int,
) -> list:
    """Build the columns of one request per child shard of ``parent_shard``.

    Empty requests are included so that every shard returns its odd-key totals.
    """
    shards = np.arange(parent_shard * fan_out, (parent_shard + 1) * fan_out + 1)
    bounds = list(
        pairwise(
            np.searchsorted(keys, shards.astype(np.uint64) * np.uint64(shard_width))
        )
    )
    key_deltas = [
        _compress_integers(np.diff(keys[start:end], prepend=np.uint64(0)))
        for start, end in bounds
    ]
    return [
        [sender] * fan_out,
        shards[:-1],
        key_deltas,
        [_compress_integers(counts[start:end]) for start, end in bounds],
    ]


def _merge_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and the positions of each request's keys."""
    request_keys = [
        _decompress_integers(key_deltas).cumsum() for key_deltas in requests["key_gaps"]
    ]
    keys, positions = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.zeros(len(keys), np.uint64)
    np.add.at(
        counts,
        positions,
        np.concatenate(
            [_decompress_integers(local_counts) for local_counts in requests["counts"]]
        ),
    )
    return (
        keys,
        counts.view(np.int64),
        np.split(positions, lengths_to_offsets(list(map(len, request_keys)))[1:-1]),
    )


def _build_response_columns(
    requests: pa.Table, key_positions: list[np.ndarray], totals: CorpusTotals
) -> list:
    compressed_totals = [
        _compress_integers(totals.counts[positions]) for positions in key_positions
    ]
    odd_key_columns = (
        [value] * len(requests) for value in (totals.odd_keys, totals.odd_total)
    )
    return [requests["sender"], requests["shard"], compressed_totals, *odd_key_columns]


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress each byte plane of 64-bit integers separately, which suits small counts and deltas."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    frames = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return b"".join([len(values).to_bytes(4), *frames])


def _decompress_integers(compressed: pa.BinaryScalar) -> np.ndarray:
    data = compressed.as_py()
    planes = np.frombuffer(
        pa.decompress(data[4:], 8 * int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    return planes.reshape(8, -1).T.ravel().view(np.uint64)
