"""A fastText-style text classifier: averaged subword embeddings and a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Subwords are the
character n-grams of lowercased words, including word boundaries. Each is hashed to a row of a
shared embedding table.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

BUCKET_BITS = 16

_MAX_SUBWORD_LENGTH = 4
_CHARS_PER_STEP = 1 << 16
# 2 ** 32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)


class SubwordHasher:
    """Extracts hashed subwords from the full text, in chunks of bounded size."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._is_letter = np.strings.isalpha(code_points.view("<U1"))
        # Many scripts write vowels as combining marks, which must not be treated as word boundaries.
        marks = [
            code
            for code in range(0x300, 0x2000)
            if unicodedata.category(chr(code))[0] == "M"
        ]
        self._in_words = code_points * self._is_letter
        self._in_words[marks] = marks

    def subwords(self, text: str | None) -> Iterator[np.ndarray]:
        """Yield an array of subword hashes per chunk, or nothing if the text has no letters."""
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le"), "<u4"
        )
        if not self._is_letter.take(code_points).any():
            return
        for start in range(0, len(code_points), _CHARS_PER_STEP):
            chunk = code_points[
                start : start + _CHARS_PER_STEP + _MAX_SUBWORD_LENGTH - 1
            ]
            yield self._starting_in_step(self._in_words.take(chunk))

    def sample(self, text: str | None, count: int, seed: int) -> np.ndarray | None:
        """Sample ``count`` subwords uniformly from the full text to estimate its mean embedding."""
        chunks = list(self.subwords(text))
        if not chunks:
            return None
        return np.resize(
            np.random.default_rng(seed).permutation(np.concatenate(chunks)), count
        )

    @staticmethod
    def _starting_in_step(letters: np.ndarray) -> np.ndarray:
        """Hash the subwords that start in this chunk.

        ``letters`` is 0 between words. A subword may start or end at a boundary but not span one.
        """
        in_word = letters != 0
        hashes = np.ones(len(letters), np.uint32)
        valid = in_word
        ngram_hashes = []
        for length in range(1, min(_MAX_SUBWORD_LENGTH, len(letters)) + 1):
            count = len(letters) - length + 1
            hashes = (hashes[:count] + letters[length - 1 :]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if length == 2:
                valid = in_word[:-1] | in_word[1:]
            elif length > 2:
                valid = valid[:count] & in_word[length - 2 : -1]
            ngram_hashes.append(hashes[:_CHARS_PER_STEP][valid[:_CHARS_PER_STEP]])
        return (np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)).astype(np.uint16)


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per hash bucket, plus weights that map the mean embedding to class logits."""

    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        num_classes: int,
        dimensions: int = 16,
        steps: int = 1500,
        batch_size: int = 32,
        learning_rate: float = 0.1,
        seed: int = 0,
    ) -> SubwordModel:
        """Minimise cross-entropy using SGD, with a learning rate that decays linearly to zero.

        ``examples`` has one row of subwords per text. The number of subwords sampled from each text
        varies between steps, so the model learns to classify both short and long texts.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
        weights = rng.normal(size=(dimensions, num_classes)).astype(np.float32)
        for step in range(steps):
            rows = rng.integers(len(examples), size=batch_size)
            cols = rng.integers(examples.shape[1], size=(batch_size, 16 << step % 3))
            subwords = examples[rows[:, None], cols].astype(np.intp)
            means = embeddings[subwords].mean(axis=1)
            errors = _softmax(means @ weights)
            errors[np.arange(batch_size), labels[rows]] -= 1
            errors *= learning_rate * (1 - step / steps)

            flat_indices = subwords[:, :, None] * dimensions + np.arange(dimensions)
            updates = np.repeat(
                errors @ weights.T / cols.shape[1], cols.shape[1], axis=0
            )
            np.subtract.at(
                embeddings.reshape(-1), flat_indices.ravel(), updates.ravel()
            )
            weights -= means.T @ errors
        return cls(embeddings, weights)

    def calibrated(self, means: np.ndarray, labels: np.ndarray) -> SubwordModel:
        """Return a copy with the temperature that minimises cross-entropy on held-out texts.

        As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a
        model with no errors on the held-out set would be overconfident.
        """
        num_classes = self.weights.shape[1]
        smoothing = 1 / (len(labels) + 2)
        targets = np.full((len(labels), num_classes), smoothing / num_classes)
        targets[np.arange(len(labels)), labels] += 1 - smoothing

        def loss(model: SubwordModel) -> float:
            return -(targets * np.log(model.probabilities(means) + 1e-300)).sum()

        return min(
            (replace(self, temperature=value) for value in _TEMPERATURES), key=loss
        )

    def mean_embedding(self, chunks: Iterator[np.ndarray]) -> np.ndarray:
        """Return the mean embedding of all subwords in a text, or NaN if it has none."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for subwords in chunks:
            total += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            count += len(subwords)
        return total / (count or np.nan)

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return _softmax(means @ self.weights / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
