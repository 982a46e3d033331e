"""A backoff n-gram language model represented as a weighted automaton with failure arcs.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models" (2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from matchlake.llm.arrays import sizes_to_offsets

_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


class NGrams(NamedTuple):
    """The distinct n-grams of one order, with their training counts and last symbols.

    ``histories`` and ``suffixes`` index the (n-1)-grams obtained by dropping the last and first symbol, respectively.
    """

    counts: np.ndarray
    symbols: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """An automaton with one state per history, one arc per training n-gram, and failure arcs to shorter histories.

    N-grams are smoothed with a Dirichlet prior based on the next lower-order model (MacKay and Peto, 1995):
    P(w | h) = (c(hw) + prior * P(w | h')) / (c(h) + prior), so the failure arc of h has weight prior / (c(h) + prior).
    The root has an arc for every symbol, with probabilities ``base_probs``. ``levels`` starts with the unigrams, which
    are indexed by symbol. ``end_symbol`` terminates a text and transitions to the start state for the next one.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        base_probs: np.ndarray,
        end_symbol: int,
        prior: float,
    ):
        self._order = len(levels)
        self._end = end_symbol
        self._alphabet = len(base_probs)
        state_offsets = sizes_to_offsets(
            [1, *(len(level.counts) for level in levels[:-1])]
        )
        labels = []
        targets = []
        weights = []
        failures = [[_ROOT_STATE]]
        failure_weights = [[0.0]]
        probabilities = base_probs
        for history_len, level in enumerate(levels):
            if history_len:
                history_counts = levels[history_len - 1].counts[level.histories]
                probabilities = (
                    level.counts + prior * probabilities[level.suffixes]
                ) / (history_counts + prior)
            target = state_offsets[history_len] + level.suffixes
            if history_len + 1 < self._order:
                failures.append(target)
                failure_weights.append(np.log10(prior / (level.counts + prior)))
                target = state_offsets[history_len + 1] + np.arange(len(target))
            if self._order > 1:
                target = np.where(
                    level.symbols == end_symbol, state_offsets[1] + end_symbol, target
                )
            has_arc = (level.counts > 0) | (history_len == 0)
            labels.append(
                self._label(
                    state_offsets[history_len] + level.histories[has_arc],
                    level.symbols[has_arc],
                )
            )
            targets.append(target[has_arc])
            weights.append(np.log10(probabilities[has_arc]))
        self._arcs = pd.Index(np.concatenate(labels))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(weights)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol in a stream of concatenated texts, scored left to right.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last order - 1
        symbols, so each lane first reads that much preceding context to reach the same state as a sequential traversal.
        """
        context_len = self._order - 1
        padded = np.pad(
            symbols,
            (context_len, -len(symbols) % _TOKENS_PER_LANE),
            constant_values=self._end,
        )
        lane_offsets = np.arange(0, len(symbols), _TOKENS_PER_LANE)
        states = np.full(len(lane_offsets), _ROOT_STATE)
        log_probs = np.zeros((context_len + _TOKENS_PER_LANE, len(lane_offsets)))
        for step, weights in enumerate(log_probs):
            current_symbols = padded[lane_offsets + step]
            pending = np.arange(len(lane_offsets))
            while len(pending):
                arcs = self._arcs.get_indexer(
                    self._label(states[pending], current_symbols[pending])
                )
                matched = pending[arcs >= 0]
                pending = pending[arcs < 0]
                arcs = arcs[arcs >= 0]
                weights[matched] += self._weights[arcs]
                weights[pending] += self._failure_weights[states[pending]]
                states[matched], states[pending] = (
                    self._targets[arcs],
                    self._failures[states[pending]],
                )
        return log_probs[context_len:].T.ravel()[: len(symbols)]

    def _label(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * self._alphabet + symbols
