"""A small character-level convolutional network that classifies a string given its context.

Characters inside and outside the string use separate embeddings. These feed one convolution, max-pooled over the whole
input and mean-pooled over the string, followed by one hidden layer. A long string is split into chunks, each wrapped in
the full string's left and right context, and its logit is the mean of the chunk logits.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHARS_BEFORE = 24
CHARS_PER_PIECE = 44
CHARS_AFTER = 8

_INPUT_WIDTH = CHARS_BEFORE + CHARS_PER_PIECE + CHARS_AFTER
_N_CHARS = 128
_N_EMBEDDED = 12
_KERNEL = 5
_N_FILTERS = 48
_N_HIDDEN = 32
_ROWS_PER_STEP, _ROWS_PER_PASS = 48, 512

StringWithContext = tuple[str, str, str]
Weights = dict[str, np.ndarray]


def encode_characters(
    samples: Sequence[StringWithContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, string, after) samples, returning a row of character codes and a sample index per chunk."""
    inputs, lengths, sample_idx = [], [], []
    for i, (before, string, after) in enumerate(samples):
        left_context = before[-CHARS_BEFORE:].rjust(CHARS_BEFORE, "\0")
        for start in range(0, max(len(string), 1), CHARS_PER_PIECE):
            # The last chunk overlaps the previous one so that it is not too short to classify.
            chunk = string[start : start + CHARS_PER_PIECE]
            chunk = (
                chunk if len(chunk) == CHARS_PER_PIECE else string[-CHARS_PER_PIECE:]
            )
            inputs.append(
                (left_context + chunk + after[:CHARS_AFTER]).ljust(_INPUT_WIDTH, "\0")
            )
            lengths.append(len(chunk))
            sample_idx.append(i)
    codes = (
        np.frombuffer("".join(inputs).encode("utf-32-le"), "<u4")
        .reshape(-1, _INPUT_WIDTH)
        .clip(max=_N_CHARS - 1)
    )
    positions = np.arange(_INPUT_WIDTH) - CHARS_BEFORE
    is_inside = (positions >= 0) & (positions < np.array(lengths, np.int64)[:, None])
    return codes.astype(np.uint8) + np.uint8(_N_CHARS) * is_inside, np.array(
        sample_idx, np.int64
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, scaled to preserve activation variance across layers."""

    def sample_normal(shape: tuple[int, ...], variance: float) -> np.ndarray:
        return rng.normal(0, np.sqrt(variance), shape).astype(np.float32)

    return {
        "embedding": sample_normal((2 * _N_CHARS, _N_EMBEDDED), 0.05),
        "kernel": sample_normal(
            (_KERNEL * _N_EMBEDDED, _N_FILTERS), 2 / (_KERNEL * _N_EMBEDDED)
        ),
        "kernel_bias": sample_normal((_N_FILTERS,), 0),
        "hidden": sample_normal((2 * _N_FILTERS, _N_HIDDEN), 1 / _N_FILTERS),
        "hidden_bias": sample_normal((_N_HIDDEN,), 0),
        "output": sample_normal((_N_HIDDEN,), 1 / _N_HIDDEN),
        "output_bias": sample_normal((1,), 0),
    }


class ForwardPass:
    """A forward pass over a batch of character codes that caches the activations for backpropagation."""

    def __init__(self, weights: Weights, codes: np.ndarray) -> None:
        self._weights, self._codes = weights, codes
        embedded = weights["embedding"].take(codes, axis=0).reshape(len(codes), -1)
        windows = sliding_window_view(embedded, _KERNEL * _N_EMBEDDED, axis=1)[
            :, ::_N_EMBEDDED
        ]
        self._windows = windows.reshape(-1, _KERNEL * _N_EMBEDDED)
        convolved = self._windows @ weights["kernel"] + weights["kernel_bias"]
        self._maps = np.maximum(convolved, 0).reshape(len(codes), -1, _N_FILTERS)
        is_inside = (codes[:, _KERNEL // 2 : -(_KERNEL // 2)] >= _N_CHARS).astype(
            self._maps.dtype
        )
        self._shares = is_inside / np.maximum(is_inside.sum(axis=1, keepdims=True), 1)
        self._pooled = np.hstack(
            [self._maps.max(axis=1), (self._shares[:, None] @ self._maps)[:, 0]]
        )
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate ``grad_logits`` and return the gradient of the loss with respect to each weight."""
        weights = self._weights
        batch_size = len(self._codes)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (self._hidden > 0)
        grad_max_pool, grad_mean_pool = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
        grad_maps = self._shares[:, :, None] * grad_mean_pool[:, None, :]
        grad_maps[
            np.arange(batch_size)[:, None],
            self._maps.argmax(axis=1),
            np.arange(_N_FILTERS),
        ] += grad_max_pool
        grad_maps = (grad_maps * (self._maps > 0)).reshape(-1, _N_FILTERS)

        grad_windows = (grad_maps @ weights["kernel"].T).reshape(
            batch_size, -1, _KERNEL, _N_EMBEDDED
        )
        grad_embedded = np.zeros(
            (batch_size, _INPUT_WIDTH, _N_EMBEDDED), grad_windows.dtype
        )
        for shift in range(_KERNEL):
            grad_embedded[:, shift : shift + grad_windows.shape[1]] += grad_windows[
                :, :, shift
            ]
        codes = self._codes.ravel()
        columns = grad_embedded.reshape(-1, _N_EMBEDDED).T
        return {
            "embedding": np.stack(
                [np.bincount(codes, column, 2 * _N_CHARS) for column in columns], axis=1
            ),
            "kernel": self._windows.T @ grad_maps,
            "kernel_bias": grad_maps.sum(axis=0),
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self._hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def train(
    samples: Sequence[StringWithContext], labels: np.ndarray, n_steps: int, seed: int
) -> Weights:
    """Minimise the logistic loss with Adam, decaying the learning rate to zero over ``n_steps`` mini-batches."""
    rng = np.random.default_rng(seed)
    codes, sample_idx = encode_characters(samples)
    targets = labels[sample_idx].astype(np.float32)
    weights = init_weights(rng)
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step, batch_idx in enumerate(
        rng.integers(len(codes), size=(n_steps, _ROWS_PER_STEP)), 1
    ):
        forward = ForwardPass(weights, codes[batch_idx])
        learning_rate = (
            0.02
            * (1 - step / (n_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in forward.gradients(
            (sigmoid(forward.logits) - targets[batch_idx]) / len(batch_idx)
        ).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def logits(weights: Weights, samples: Sequence[StringWithContext]) -> np.ndarray:
    """Return the logit of each sample, averaged over its chunks."""
    codes, sample_idx = encode_characters(samples)
    chunk_logits = np.zeros(len(codes))
    for start in range(0, len(codes), _ROWS_PER_PASS):
        chunk_logits[start : start + _ROWS_PER_PASS] = ForwardPass(
            weights, codes[start : start + _ROWS_PER_PASS]
        ).logits
    return np.bincount(sample_idx, chunk_logits) / np.bincount(sample_idx)
