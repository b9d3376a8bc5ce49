"""The CGK embedding of edit distance into Hamming distance, and bit-sampling LSH on top of it.

At each step, a random walk appends the current character to the embedding, and a random bit that
depends on the step and that character decides whether it advances. After an edit, the walks over
two strings diverge randomly until they realign, and match from then on (Chakraborty, Goldenberg and
Koucký, STOC 2016; Zhang and Zhang, "EmbedJoin", KDD 2017).

Mismatches therefore occur in contiguous runs, so each hash table samples its positions from one
band of the embedding and is unaffected by mismatches outside that band.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from flowsieve.llm.arrays import expand_segments, hash_columns
from flowsieve.llm.texts import code_points

WINDOW_SIZES = (12, 24, 48, 96, 192, 384)
BAND_STEPS = 36
SAMPLED_STEPS = 20
TABLE_STRIDE = 8
WINDOW_BATCH_SIZE = 16_384
MAX_WALKS = 32
CALIBRATION_TRIALS = 400
TRIAL_BATCH_SIZE = 25
# The 32-bit golden ratio constant, an odd multiplier that mixes a character into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``size`` characters that start every ``stride`` characters.

    Each window is embedded by ``walks`` random walks. Each hash table samples from ``band``
    consecutive steps of an embedding.
    """

    size: int
    stride: int
    band: int
    walks: int


def embed(
    characters: np.ndarray, starts: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's characters and positions for walks from ``starts`` with shared random bits."""
    positions = starts.copy()
    for factor, shift in rng.integers(256, size=(steps, 2), dtype=np.uint8):
        step_chars = characters.take(positions, mode="clip")
        yield step_chars, positions
        positions += step_chars * factor + shift >= 128


def compute_lsh_keys(
    texts: Sequence[str],
    config: WindowConfig,
    walk_id: int,
    stride: int,
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute one walk's LSH keys for windows that start every ``stride`` characters.

    Returns each key, the index of its text and the position in that text where its band ends.
    ``key_filter`` takes the low 32 bits of an array of keys and returns the indices to keep.
    """
    characters, offsets = code_points(texts)
    # Truncating characters to their low byte can only add candidates.
    characters = characters.astype(np.uint8)
    rows, window_indices = expand_segments(-(-np.diff(offsets) // stride))
    results = [np.zeros((3, 0), np.int64)]
    for batch_start in range(0, len(rows), WINDOW_BATCH_SIZE):
        batch_rows = rows[batch_start : batch_start + WINDOW_BATCH_SIZE]
        starts = (
            offsets[batch_rows]
            + stride * window_indices[batch_start : batch_start + WINDOW_BATCH_SIZE]
        )
        for table_id, keys, positions in _hash_sampled_steps(
            characters, starts, config, walk_id
        ):
            selected = key_filter(keys) if key_filter else np.arange(len(keys))
            results.append(
                np.array(
                    [
                        keys[selected] + np.int64(table_id << 32),
                        batch_rows[selected],
                        positions[selected],
                    ]
                )
            )
    keys, rows, positions = np.hstack(results)
    in_bounds = positions < offsets[rows + 1]
    return keys[in_bounds], rows[in_bounds], (positions - offsets[rows])[in_bounds]


def _hash_sampled_steps(
    characters: np.ndarray, starts: np.ndarray, config: WindowConfig, walk_id: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each hash table's id, along with every window's hash key and current walk position."""
    rng = np.random.default_rng([config.size, walk_id])
    band = deque(maxlen=config.band)
    steps = 2 * config.size
    for step, (step_chars, positions) in enumerate(
        embed(characters, starts, steps, rng), start=1
    ):
        band.append(step_chars)
        if step >= config.band and (step - config.band) % TABLE_STRIDE == 0:
            sample_indices = np.resize(
                rng.permutation(config.band), (SAMPLED_STEPS // 4, 4)
            )
            sample = np.array(
                [[band[index] for index in group] for group in sample_indices]
            )
            sample *= (
                rng.integers(256, size=(*sample_indices.shape, 1), dtype=np.uint8) | 1
            )
            table_id = int(rng.integers(2**31))
            keys = np.full(len(starts), table_id, np.uint32)
            for byte in sample.sum(axis=0, dtype=np.uint8):
                keys += byte
                keys *= HASH_MULTIPLIER
            yield table_id, keys, positions


def calibrate(
    window_size: int, length: int, num_edits: int, target_recall: float
) -> tuple[WindowConfig, float]:
    """Find the window config with the fewest walks needed for items of at least ``length`` characters.

    Walks are added until ``target_recall`` of the trial copies collide with their originals. The
    originals are random strings of ``length`` letters. Each copy has ``num_edits`` random edits and
    a prefix of random length. Also returns the achieved recall, which is below the target only if
    ``MAX_WALKS`` walks are not enough.
    """
    rng = np.random.default_rng([window_size, length])

    def generate_letters(count: int) -> str:
        return rng.integers(ord("a"), ord("z") + 1, count, np.uint8).tobytes().decode()

    def make_edited_copy(text: str) -> str:
        for position in sorted(
            rng.choice(length, num_edits, replace=False), reverse=True
        ):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            text = (
                text[:position]
                + generate_letters(num_inserted)
                + text[position + num_deleted :]
            )
        return generate_letters(rng.integers(window_size)) + text

    originals = [generate_letters(length) for _ in range(CALIBRATION_TRIALS)]
    missed = [(original, make_edited_copy(original)) for original in originals]
    # This stride guarantees that an exact copy contains the entire first band of some window.
    band = min(BAND_STEPS, length - length // 4)
    config = WindowConfig(
        window_size, min(window_size // 2, length - band), band, walks=0
    )
    while True:
        batches = (
            missed[i : i + TRIAL_BATCH_SIZE]
            for i in range(0, len(missed), TRIAL_BATCH_SIZE)
        )
        missed = [
            trial for batch in batches for trial in _missed_by_next_walk(batch, config)
        ]
        config, recall = (
            replace(config, walks=config.walks + 1),
            1 - len(missed) / CALIBRATION_TRIALS,
        )
        if recall >= target_recall or config.walks == MAX_WALKS:
            return config, recall


def _missed_by_next_walk(
    trials: list[tuple[str, str]], config: WindowConfig
) -> list[tuple[str, str]]:
    originals, copies = zip(*trials)
    original_hashes = hash_columns(
        *compute_lsh_keys(originals, config, config.walks, 1)[:2]
    )
    keys, rows, _ = compute_lsh_keys(copies, config, config.walks, config.stride)
    matched_rows = set(
        rows[np.isin(hash_columns(keys, rows), original_hashes)].tolist()
    )
    return [trial for row, trial in enumerate(trials) if row not in matched_rows]
