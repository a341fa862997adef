"""Gap-weighted subsequence kernel on words, and a linear SVM trained on landmark features.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger, "Using
the Nyström Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from tallyvane.llm import arrays

# A word's features are its three-character subsequences, including start and end markers. Each gap
# may skip up to MAX_SKIP characters, and each skipped character multiplies the weight by DECAY.
MAX_SKIP = 2
DECAY = 0.7
# The normalised kernel is raised to this power so that unrelated words score near 0.
DEGREE = 3
_WORD_BATCH_SIZE = 1024


class Landmarks:
    """Landmark words for kernel approximation, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_idx, features, weights = _subsequence_features(self.words)
        order = np.argsort(features, kind="stable")
        self.owners = word_idx[order]
        self.weights = weights[order]
        self.features, self.starts, self.counts = np.unique(
            features[order], return_index=True, return_counts=True
        )

    def kernel(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in consecutive batches of rows."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_idx, features, weights = _subsequence_features(batch)
            slots = np.minimum(
                np.searchsorted(self.features, features), len(self.features) - 1
            )
            hits = np.flatnonzero(self.features[slots] == features)
            counts = self.counts[slots[hits]]
            matches = arrays.concat_ranges(self.starts[slots[hits]], counts)
            flat_idx = (
                np.repeat(word_idx[hits] * len(self.words), counts)
                + self.owners[matches]
            )
            products = np.repeat(weights[hits], counts) * self.weights[matches]
            cosines = np.bincount(flat_idx, products, len(batch) * len(self.words))
            yield _power(cosines.reshape(len(batch), -1), DEGREE)

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Return the sum of each word's kernel values, weighted by the landmark coefficients."""
        sums = ((batch * coefficients).sum(axis=1) for batch in self.kernel(words))
        return np.concatenate([np.empty(0), *sums])

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection matrix.

        Multiplying kernel rows by it gives features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel(self.words)))
        )
        is_stable = eigenvalues > 1e-6
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using Newton's method.

    ``labels`` are -1 or +1. Returns the weights and bias.
    """
    signed = np.column_stack([features, np.ones(len(labels))]) * labels[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - signed @ weights, 0) ** 2
        )

    weights = np.zeros(signed.shape[1])
    while True:
        support_vectors = signed[signed @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(new_weights) > (1 - 1e-9) * loss(weights):
            return weights[:-1], float(weights[-1])
        weights = new_weights


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as (word index, feature, weight) arrays."""
    padded = "".join(f" {word} " for word in words).encode("utf-16-le")
    code_units = np.frombuffer(padded, np.uint16).astype(np.int64)
    word_idx = (np.cumsum(code_units == ord(" ")) - 1) // 2
    keys = []
    # Pack keys so one sort groups equal features: 48-bit feature, 12-bit word, 3-bit skip count.
    for first_step, second_step in product(range(1, MAX_SKIP + 2), repeat=2):
        span = first_step + second_step
        pos = np.flatnonzero(word_idx[span:] == word_idx[:-span])
        features = (
            code_units[pos] << 32
            | code_units[pos + first_step] << 16
            | code_units[pos + span]
        )
        keys.append(features << 15 | word_idx[pos] << 3 | span - 2)
    keys = np.sort(np.concatenate(keys))
    starts = arrays.find_run_starts(keys >> 3)
    weights = np.add.reduceat((DECAY ** np.arange(8))[keys & 7], starts)
    word_idx = keys[starts] >> 3 & 0xFFF
    features = keys[starts] >> 15
    return (
        word_idx,
        features,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


def _power(values: np.ndarray, degree: int) -> np.ndarray:
    """Exponentiate by repeated multiplication, much faster than ``**`` for small integer degrees."""
    return values if degree == 1 else values * _power(values, degree - 1)
