"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction; a unit vector passes it if their inner product meets a threshold. A
code's directions are all concatenations of one random codeword per block. With billions of
filters, unrelated vectors rarely collide, yet the filters that a vector passes can be enumerated
from just its inner products with the small set of codewords.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIMENSION = 64
NUM_BLOCKS = 4
MIN_CODEWORDS = 128
# Codes are sized so that a vector passes about this many filters per code.
FILTERS_PER_CODE = 3
# Upper bound on the expected number of vectors that pass a given filter by chance.
RANDOM_OCCUPANCY = 0.01
NUM_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes. Tasks regenerate them from the seed, so no codebook is shipped."""

    words: int
    threshold: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build filters so that a pair at ``min_cosine`` collides with probability ``recall``.

        Each code applies its own random rotation, so the collision probability depends only on
        the angle and is estimated from random pairs. More similar pairs have higher recall.
        """
        num_directions = vectors * FILTERS_PER_CODE / RANDOM_OCCUPANCY
        num_codewords = max(
            MIN_CODEWORDS, math.ceil(num_directions ** (1 / NUM_BLOCKS))
        )
        single_code = cls(
            num_codewords,
            _cap_threshold(FILTERS_PER_CODE / num_codewords**NUM_BLOCKS),
            1,
            seed,
        )

        samples, noise = np.random.default_rng(seed).normal(
            size=(2, NUM_TRIAL_PAIRS, DIMENSION)
        )
        neighbors = min_cosine * samples + math.sqrt(1 - min_cosine**2) * noise
        collisions = set(zip(*single_code.passed(samples))) & set(
            zip(*single_code.passed(neighbors))
        )
        collision_rate = (
            len({pair_index for pair_index, _ in collisions}) / NUM_TRIAL_PAIRS
        )
        if not collision_rate:
            raise ValueError(
                f"a cosine of {min_cosine} is too low for a near-duplicate search"
            )
        return replace(
            single_code,
            codes=math.ceil(math.log1p(-recall) / math.log1p(-collision_rate)),
        )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters each row passes."""
        row_indices, filter_ids = [], []
        for code_index in range(self.codes):
            rows, direction_ids = _list_decode(
                self.word_scores(vectors, code_index), self.threshold
            )
            row_indices.append(rows)
            filter_ids.append(direction_ids * self.codes + code_index)
        return np.concatenate(row_indices), np.concatenate(filter_ids)

    def word_scores(self, vectors: np.ndarray, code_index: int) -> np.ndarray:
        """Return partial inner products, indexed by block, vector and codeword.

        The rotation also projects higher-dimensional vectors down to the code's dimension. Single
        precision is sufficient because the scores are only used to select candidates.
        """
        rng = np.random.default_rng([self.seed, code_index])
        codewords = l2_normalize(
            rng.normal(size=(NUM_BLOCKS, self.words, DIMENSION // NUM_BLOCKS))
        )
        input_dim = vectors.shape[1]
        rotation = np.linalg.qr(
            rng.normal(size=(max(input_dim, DIMENSION), DIMENSION))
        ).Q
        blocks = l2_normalize(vectors @ rotation[:input_dim]).reshape(
            len(vectors), NUM_BLOCKS, -1
        )
        blocks = blocks.astype(np.float32)
        codewords = codewords.astype(np.float32) / math.sqrt(NUM_BLOCKS)
        return blocks.transpose(1, 0, 2) @ codewords.transpose(0, 2, 1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with L2-normalized rows."""
    return l2_normalize(
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _cap_threshold(area_fraction: float) -> float:
    """Return the inner product threshold of a cap covering ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((DIMENSION - 3) / 2))
    return float(
        np.interp(area_fraction, cumulative_area / cumulative_area[-1], heights)
    )


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate combinations of one codeword per block whose total score meets ``threshold``.

    Slack is the margin by which the best combination exceeds the threshold; each suboptimal
    codeword reduces it. Partial combinations with negative slack are pruned, so every remaining
    one yields at least one result.
    """
    max_scores = scores.max(axis=2)
    initial_slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(initial_slack >= 0)
    slack = initial_slack[rows]
    direction_ids = np.zeros(len(rows), np.int64)
    for block_scores, block_max in zip(scores, max_scores):
        candidates = np.flatnonzero(
            block_scores >= (block_max - initial_slack)[:, None]
        )
        candidate_rows, candidate_codewords = np.divmod(
            candidates, block_scores.shape[1]
        )
        starts = np.searchsorted(candidate_rows, rows)
        counts = np.searchsorted(candidate_rows, rows, side="right") - starts
        codeword_ids = candidate_codewords[
            np.repeat(starts - counts.cumsum() + counts, counts)
            + np.arange(counts.sum())
        ]
        rows = rows.repeat(counts)
        slack = slack.repeat(counts) - (
            block_max[rows] - block_scores[rows, codeword_ids]
        )
        direction_ids = (
            direction_ids.repeat(counts) * block_scores.shape[1] + codeword_ids
        )
        is_feasible = slack >= 0
        rows = rows[is_feasible]
        slack = slack[is_feasible]
        direction_ids = direction_ids[is_feasible]
    return rows, direction_ids
