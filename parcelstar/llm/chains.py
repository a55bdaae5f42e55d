"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np


class LabelPosteriors(NamedTuple):
    """Per-token label probabilities given the prefix (`forward`) or full sequence (`marginals`)."""

    forward: np.ndarray
    marginals: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> LabelPosteriors:
    """Compute exact label posteriors for the sequences in `scores`, delimited by row `offsets`.

    `scores` and `transitions` are log potentials. Sequences are concatenated with separators whose
    dedicated label keeps them independent. The result is split into equal-length chunks that are
    processed in parallel; the product of each chunk's transfer matrices gives the message into the
    next. The step count is thus the square root of the token count, regardless of sequence length.
    """
    num_labels = scores.shape[1]
    positions = np.arange(len(scores)) + np.repeat(
        np.arange(1, len(offsets)), np.diff(offsets)
    )
    chunk_size = isqrt(len(scores) + len(offsets)) + 1
    emissions = np.zeros((num_labels + 1, chunk_size * chunk_size), np.float32)
    emissions[num_labels] = 1
    emissions[num_labels, positions] = 0
    by_label = np.ascontiguousarray(scores.T)
    emissions[:num_labels, positions] = np.exp(
        np.maximum(by_label - by_label.max(axis=0), -30)
    )
    # From here on the axes are (step, label, chunk).
    emissions = np.ascontiguousarray(
        emissions.reshape(-1, chunk_size, chunk_size).transpose(2, 0, 1)
    )
    exp_transitions = np.ones((num_labels + 1, num_labels + 1), np.float32)
    exp_transitions[:num_labels, :num_labels] = np.exp(transitions - transitions.max())

    alpha, beta = _compute_boundary_messages(emissions, exp_transitions)
    forward = np.empty_like(emissions)
    marginals = np.empty_like(emissions)
    for step in range(chunk_size):
        forward[step] = alpha = _normalised(exp_transitions.T @ alpha * emissions[step])
    for step in reversed(range(chunk_size)):
        marginals[step] = _normalised(forward[step] * beta)
        beta = _normalised(exp_transitions @ (emissions[step] * beta))
    return LabelPosteriors(
        *(
            _flatten_lanes(chunks[:, :num_labels], positions)
            for chunks in (forward, marginals)
        )
    )


def expected_transitions(
    posteriors: LabelPosteriors, target_indices: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the expected counts of label transitions into the tokens at `target_indices`."""
    exp_transitions = np.exp(transitions - transitions.max())
    prev_alpha = posteriors.forward[target_indices - 1]
    return exp_transitions * (
        prev_alpha.T
        @ (posteriors.marginals[target_indices] / (prev_alpha @ exp_transitions))
    )


def _compute_boundary_messages(
    emissions: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message into each chunk and the backward message at its end."""
    _, num_states, num_chunks = emissions.shape
    transfer = np.repeat(
        np.eye(num_states, dtype=np.float32)[:, :, None], num_chunks, axis=2
    )
    for step_emissions in emissions:
        transfer = exp_transitions.T @ transfer * step_emissions
        transfer /= transfer.sum(axis=(0, 1))
    alpha, beta = np.ones((2, num_states, num_chunks), np.float32)
    for chunk in range(1, num_chunks):
        alpha[:, chunk] = _normalised(alpha[:, chunk - 1] @ transfer[:, :, chunk - 1])
        beta[:, -chunk - 1] = _normalised(transfer[:, :, -chunk] @ beta[:, -chunk])
    return alpha, beta


def _normalised(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _flatten_lanes(chunks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (
        chunks.transpose(1, 2, 0).reshape(chunks.shape[1], -1).take(positions, axis=1).T
    )
