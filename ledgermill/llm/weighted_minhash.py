"""Weighted MinHash using improved consistent weighted sampling (ICWS), with LSH banding.

Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. See
Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgermill.llm.shingles import HASH, mix64

_TABLE_BITS = 12
_ELEMENTS_PER_BATCH = 1_024


@dataclass
class WeightedMinHashSampler:
    """Computes weighted MinHash signatures of `bands * rows` samples.

    Each element needs two Gamma(2, 1) variates and one uniform variate per sample. These come from
    lookup tables indexed by five disjoint bit fields of the element's hash. Each gamma variate is
    the sum of two exponential variates.
    """

    bands: int
    rows: int
    seed: int = 0
    _tables: tuple | None = None

    def _variates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the variate tables, generated lazily to avoid serializing them to executors."""
        if self._tables is None:
            rng = np.random.default_rng(self.seed)
            shape = (2**_TABLE_BITS, self.bands * self.rows)
            exponential = rng.standard_exponential(
                (4, *shape), np.float32
            ) + np.float32(1e-9)
            self._tables = exponential, rng.random(shape, np.float32)
        return self._tables

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized weight."""
        (exponential, uniform), columns = self._variates(), np.arange(
            self.bands * self.rows
        )
        min_log_a = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), HASH)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            hashes = mix64(elements[batch])
            indices = [(hashes >> (_TABLE_BITS * i)) % 2**_TABLE_BITS for i in range(5)]
            r = exponential[0][indices[0]] + exponential[1][indices[1]]
            c = exponential[2][indices[2]] + exponential[3][indices[3]]
            beta = uniform[indices[4]]
            t = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            argmin = log_a.argmin(axis=0)
            batch_signature = hashes[argmin] + t[argmin, columns].astype(np.int64).view(
                HASH
            )
            signature = np.where(
                log_a[argmin, columns] < min_log_a, batch_signature, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[argmin, columns])
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two vectors share a key if all samples in the band match."""
        signature = self.samples(elements, weights)
        positional_hashes = mix64(
            signature ^ mix64(np.arange(len(signature), dtype=HASH))
        )
        return (
            positional_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        )
