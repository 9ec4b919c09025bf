"""A linear softmax classifier over averaged embeddings of hashed subwords (Joulin et al., 2017)."""

import sys
from collections.abc import Iterator

import numpy as np

BUCKET_BITS = 18
DIMENSION = 16
LONGEST_SUBWORD = 4
CHARS_AT_ONCE = 16_384
# 2 ** 32 divided by the golden ratio, the usual multiplier for hashing into the top bits.
MULTIPLIER = np.uint32(0x9E3779B1)

STEPS = 3_000
EXAMPLES_PER_STEP = 32
SUBWORDS_PER_EXAMPLE = 48
LEARNING_RATE = 0.5


def build_letter_table() -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def buckets(text: str, is_letter: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all subwords of a text, in chunks of bounded size.

    A subword is an n-gram of up to four lowercased letters, where the first and last positions may
    be word boundaries instead.
    """
    padded = f" {text.lower()}{' ' * (LONGEST_SUBWORD - 1)}"
    for start in range(0, len(padded) - LONGEST_SUBWORD + 1, CHARS_AT_ONCE):
        chunk = padded[start : start + CHARS_AT_ONCE + LONGEST_SUBWORD - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        letter_mask = is_letter.take(code_points)
        symbols = code_points * letter_mask
        count = len(code_points) - LONGEST_SUBWORD + 1
        hashes = (symbols[:count] + 1) * MULTIPLIER
        subword_hashes = [hashes[letter_mask[:count]]]
        within_word = True
        for offset in range(1, LONGEST_SUBWORD):
            hashes = (hashes + symbols[offset : offset + count]) * MULTIPLIER
            subword_hashes.append(
                hashes[
                    (
                        within_word
                        if offset > 1
                        else letter_mask[:count] | letter_mask[1 : count + 1]
                    )
                ]
            )
            within_word = within_word & letter_mask[offset : offset + count]
        yield np.concatenate(subword_hashes) >> (32 - BUCKET_BITS)


def sum_embeddings(
    text: str, embeddings: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Return a text's summed subword embeddings, subword count and count of trained subwords."""
    total = np.zeros(DIMENSION)
    num_subwords = 0
    num_trained = 0
    for bucket_ids in buckets(text, is_letter):
        vectors = embeddings.take(bucket_ids, axis=0)
        total += np.ones(len(bucket_ids), np.float32) @ vectors
        num_subwords += len(bucket_ids)
        num_trained += np.count_nonzero(vectors[:, 0])
    return total, num_subwords, num_trained


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_sgd(
    examples: np.ndarray, labels: np.ndarray, num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights to rows of bucket ids by stochastic gradient descent.

    Each step samples only a few subwords per example, which makes the model robust to short texts.
    Embeddings are initialized to zero, so subwords unseen in training do not favor any class.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSION), np.float32)
    output_weights = (
        rng.normal(size=(DIMENSION, num_classes)).astype(np.float32) / DIMENSION**0.5
    )
    for lr in np.linspace(LEARNING_RATE, 0, STEPS, endpoint=False, dtype=np.float32):
        rows = rng.integers(len(examples), size=EXAMPLES_PER_STEP)
        columns = rng.integers(
            examples.shape[1], size=(len(rows), SUBWORDS_PER_EXAMPLE)
        )
        batch = examples[rows[:, None], columns]
        hidden = embeddings.take(batch, axis=0).mean(axis=1)
        error = softmax(hidden @ output_weights)
        error[np.arange(len(rows)), labels[rows]] -= 1
        updates = (error @ output_weights.T * (lr / SUBWORDS_PER_EXAMPLE)).repeat(
            batch.shape[1], axis=0
        )
        flat_indices = batch.reshape(-1, 1) * DIMENSION + np.arange(DIMENSION)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        output_weights -= lr / len(rows) * hidden.T @ error
    return embeddings, output_weights
