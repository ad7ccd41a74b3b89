"""Binary encoding of vectors using iterative quantisation (ITQ).

Gong and Lazebnik, "Iterative Quantization: A Procrustean Approach to Learning Binary Codes" (2011).
The principal components are rotated so that the points lie close to the vertices of a hypercube, which
balances the variance across bits and keeps most points away from the quantisation boundaries.
"""

from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
ROTATION_STEPS = 30
PROBES = 8192
MAX_ROTATIONS = 64
# Maximum norm of the centring vector, so that centring at most doubles a small angle between unit vectors.
MAX_CENTRE = 0.5
HAMMING_MARGIN = 1.25


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass(frozen=True)
class BinaryEncoder:
    """Encoder that splits a vector's binary code into keys of `key_bits` bits, one per hash table.

    Two vectors form a candidate pair if their keys match in any table and the Hamming distance
    between their codes is at most `radius`.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = (l2_normalize(vectors) - self.centre) @ self.projection[
            :, : self.tables * self.key_bits
        ] > 0
        return bits.reshape(-1, self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binary code assignment and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))[0]
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector towards a random one in the batch, to a similarity of `cosine` with the original."""
    targets = rng.permutation(vectors) + 0.1 * l2_normalize(
        rng.standard_normal(vectors.shape)
    )
    orthogonal = l2_normalize(
        targets - np.sum(targets * vectors, axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def fit_binary_encoder(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int = 0
) -> BinaryEncoder:
    """Fit an encoder, adding randomly initialised ITQ rotations until the hash tables reach the target `recall`.

    Recall is measured on worst-case pairs generated from the sample at exactly `min_cosine`.
    More similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    probes = l2_normalize(sample)[rng.integers(len(sample), size=PROBES)]
    neighbours = _rotate_to_cosine(probes, min_cosine, rng)
    # Training on perturbed points keeps the problem well posed for very small samples.
    points = _rotate_to_cosine(probes[: PROBES // 2], min_cosine, rng)
    centre = l2_normalize(sample).mean(axis=0)
    centre *= MAX_CENTRE / max(np.linalg.norm(centre), MAX_CENTRE)
    components = np.linalg.svd(points - centre, full_matrices=False)[2][
        :ROTATION_BITS
    ].T
    components = np.pad(components, [(0, 0), (0, ROTATION_BITS - components.shape[1])])

    projections = []
    while len(projections) < MAX_ROTATIONS:
        projections.append(
            components @ learn_rotation((points - centre) @ components, rng)
        )
        encoder = BinaryEncoder(centre, np.hstack(projections), key_bits)
        differing_bits = encoder.keys(probes) ^ encoder.keys(neighbours)
        if np.mean((differing_bits == 0).any(axis=1)) >= recall:
            radius = (
                int(HAMMING_MARGIN * np.bitwise_count(differing_bits).sum(axis=1).max())
                + key_bits
            )
            return BinaryEncoder(centre, encoder.projection, key_bits, radius)
    raise ValueError(
        f"Keys of {key_bits} bits cannot find {recall:.1%} of the pairs at a cosine of {min_cosine}."
    )
