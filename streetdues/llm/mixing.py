"""Vectorized logistic context mixing, based on the PAQ compressors (Mahoney, 2005).

Each byte is predicted bit by bit along its Huffman code. For each bit, five predictors look up its 0 and 1
counts in a context: the previous one to four bytes, and the hashed word prefix. Their log odds are
combined with weights selected by a gate, based on the observation counts of the two longest contexts. An
adaptive probability map then corrects the mixed prediction. The weights and the map are trained online,
with one gradient step per mini-batch.

All inputs to a prediction are packed into one 64-bit *event*: the four preceding bytes, the byte
itself, and a 24-bit hash of the word prefix. Duplicate events are usually evaluated only once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from streetdues.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    ragged_range,
    row_sums,
    splitmix64,
)

# Terminates every text. This byte never occurs in UTF-8.
END_OF_TEXT = 0xFF

N_CONTEXTS = 5

_EVIDENCE_LEVELS = 12
_N_GATES = _EVIDENCE_LEVELS**2
_MAP_STEPS = 48
_MAX_LOG_ODDS = 11.99
_PRIOR_COUNT = np.float32(0.2)
_WEIGHT_RATE, _MAP_RATE = 0.15, 0.02
_EVENT_BATCH_SIZE = 1 << 13
_EVENTS_HELD = 1 << 21
_REMEMBERED_BITS = 22

# An untrained mixer averages the five predictions.
_INITIAL_WEIGHTS = np.linspace(1, 1 / N_CONTEXTS, N_CONTEXTS, dtype=np.float32)[:, None]

# Tabulation hashing: a word's hash is the sum of these values, indexed by each byte and its position in the word.
_BYTE_HASHES = splitmix64(np.arange(1, 256 * 32 + 1, dtype=np.uint64)).astype(np.uint32)


def extract_events(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array with one event per byte of each text, including the end-of-text marker."""
    text_ends = words.bounds[words.of_text[1:]]
    data = np.insert(words.data, text_ends, END_OF_TEXT)
    offsets = words.bounds[words.of_text] + np.arange(len(words.of_text))
    padded = np.concatenate((np.zeros(4, np.uint8), data, np.zeros(3, np.uint8)))
    events = np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 40) - 1
    )
    for position in range(4):
        # Mask out context bytes that belong to the previous text.
        events[offsets[:-1][np.diff(offsets) > position] + position] &= ~np.uint64(
            (1 << 8 * (4 - position)) - 1
        )

    lengths = np.insert(np.diff(words.bounds), words.of_text[1:], 1)
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(data), dtype=np.uint16) - np.repeat(
        starts.astype(np.uint16), lengths
    )
    prefix_hashes = np.zeros(len(data), np.uint32)
    np.cumsum(
        _BYTE_HASHES.take(((positions & 31) << 8 | data)[:-1]),
        out=prefix_hashes[1:],
        dtype=np.uint32,
    )
    prefix_hashes -= np.repeat(prefix_hashes[starts], lengths)
    events.view("<u4")[1::2] |= prefix_hashes << 8
    return events, offsets


def count_events(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct events and their frequencies, aggregated over a few batches at a time."""
    partial_counts: list[tuple[np.ndarray, np.ndarray]] = []
    for events in batches:
        distinct_events, frequencies = np.unique(events, return_counts=True)
        partial_counts.append((distinct_events, frequencies.astype(np.uint32)))
        if sum(len(batch_events) for batch_events, _ in partial_counts) > _EVENTS_HELD:
            yield _flush_counts(partial_counts)
    if partial_counts:
        yield _flush_counts(partial_counts)


@dataclass(frozen=True)
class HuffmanCode:
    """Each byte's path through a Huffman tree, stored as ragged arrays of nodes and branch bits."""

    nodes: np.ndarray
    bits: np.ndarray
    bounds: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> HuffmanCode:
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        heap = sorted((int(count) + 1, [byte]) for byte, count in enumerate(counts))
        while len(heap) > 1:
            branches = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, symbols) in enumerate(branches):
                for byte in symbols:
                    # Frequently visited nodes get low ids, so that a context's slots share a cache line.
                    paths[byte].insert(0, (len(heap), bit))
            heapq.heappush(
                heap, (branches[0][0] + branches[1][0], branches[0][1] + branches[1][1])
            )
        nodes, bits = np.concatenate(paths).T
        return cls(
            nodes.copy(),
            bits.astype(np.uint8),
            lengths_to_offsets([len(path) for path in paths]),
        )

    def spell(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each pair's byte, returning the code lengths and the concatenated path nodes and bits."""
        symbols = pairs.astype(np.uint8)
        lengths = np.diff(self.bounds).take(symbols)
        indices = ragged_range(self.bounds.take(symbols), lengths)
        return lengths, self.nodes.take(indices), self.bits.take(indices)


@dataclass(frozen=True)
class ContextCode(HuffmanCode):
    """Huffman code with one slot per sorted (context, node) key, plus an empty sentinel slot for unseen keys."""

    keys: np.ndarray

    @classmethod
    def of(cls, code: HuffmanCode, keys: np.ndarray) -> ContextCode:
        return cls(code.nodes, code.bits, code.bounds, np.append(keys, ~np.uint64(0)))

    @staticmethod
    def keys_of(
        pairs: np.ndarray, lengths: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return np.repeat(pairs >> 8 << 8, lengths, axis=-1) | nodes.view(np.uint64)

    def slots(
        self, pairs: np.ndarray, lengths: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        keys = self.keys_of(pairs, lengths, nodes)
        slots = np.searchsorted(self.keys, keys)
        return np.where(self.keys.take(slots) == keys, slots, len(self.keys) - 1)


@dataclass(frozen=True)
class PathCode(HuffmanCode):
    """Huffman code for counts fetched for specific ``pairs``, with one slot per node on each pair's path."""

    pairs: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, code: HuffmanCode, pairs: np.ndarray) -> PathCode:
        order = np.argsort(pairs)
        offsets = lengths_to_offsets(np.diff(code.bounds).take(pairs.astype(np.uint8)))
        return cls(
            code.nodes, code.bits, code.bounds, pairs.take(order), offsets.take(order)
        )

    def slots(
        self, pairs: np.ndarray, lengths: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        shifts = (
            self.firsts.take(np.searchsorted(self.pairs, pairs))
            - lengths_to_offsets(lengths)[:-1]
        )
        return np.repeat(shifts, lengths, axis=-1) + np.arange(len(nodes))


def build_context_pairs(events: np.ndarray) -> np.ndarray:
    """Return packed (context, byte) pairs with the byte in the lowest 8 bits, one row per context type."""
    history = events & np.uint64(0xFFFFFFFF)
    # The word's last three bytes resolve most hash collisions.
    suffix = history >> 8
    for shift in (0, 8, 16):
        suffix[(suffix >> shift).astype(np.uint8) == ord(" ")] &= ~np.uint64(
            (256 << shift) - 1
        )
    contexts = np.stack(
        (
            history >> 24,
            history >> 16,
            history >> 8,
            history,
            events >> 40 << 24 | suffix,
        )
    )
    contexts += np.arange(1, N_CONTEXTS + 1, dtype=np.uint64)[:, None] << 48
    return contexts << 8 | (events >> 32).astype(np.uint8)


class BitDecisions:
    """The Huffman-coded bits of a batch of events, with each bit's count table slot in every context."""

    def __init__(self, events: np.ndarray, code: ContextCode | PathCode) -> None:
        pairs = build_context_pairs(events)
        self.lengths, self.nodes, self.bits = code.spell(pairs[0])
        self.slots = code.slots(pairs, self.lengths, self.nodes)


def count_bits(
    counts: np.ndarray,
    code: ContextCode,
    distinct_events: np.ndarray,
    frequencies: np.ndarray,
) -> None:
    """Accumulate the bits of ``count_events`` output into ``counts``, which holds the 0 and 1 counts per slot."""
    for start in range(0, len(distinct_events), _EVENT_BATCH_SIZE):
        batch_slice = slice(start, start + _EVENT_BATCH_SIZE)
        decisions = BitDecisions(distinct_events[batch_slice], code)
        increments = np.repeat(
            frequencies[batch_slice].astype(counts.dtype), decisions.lengths
        )
        for slots in decisions.slots:
            np.add.at(counts.ravel(), 2 * slots + decisions.bits, increments)


class Mixer:
    """Logistic mixer with gated weights and an adaptive probability map, over fixed bit counts."""

    N_PARAMETERS = N_CONTEXTS * _N_GATES + 255 * _MAP_STEPS

    def __init__(
        self,
        code: ContextCode | PathCode,
        counts: np.ndarray,
        parameters: np.ndarray | None = None,
    ) -> None:
        self._code, self._counts = code, counts
        self.parameters = (
            np.zeros(self.N_PARAMETERS, np.float32)
            if parameters is None
            else parameters
        )
        self.squared_gradients = np.zeros(self.N_PARAMETERS)
        weights, self._corrections = np.split(self.parameters, [N_CONTEXTS * _N_GATES])
        self._weights = weights.reshape(N_CONTEXTS, _N_GATES)

    def learn(self, distinct_events: np.ndarray, frequencies: np.ndarray) -> None:
        """Train with mini-batch AdaGrad on ``count_events`` output that is already included in the counts.

        Predictions use leave-one-out counts; otherwise rare contexts would appear perfectly predictive.
        """
        n_steps = max(
            min(len(distinct_events) // 64, 32),
            -(-len(distinct_events) // _EVENT_BATCH_SIZE),
        )
        for step in range(n_steps):
            decisions = BitDecisions(distinct_events[step::n_steps], self._code)
            sample_weights = np.repeat(
                frequencies[step::n_steps].astype(np.float32), decisions.lengths
            )
            inputs, gates, log_odds, map_indices = self._predict(
                decisions, counted=True
            )
            mixer_error = sample_weights * (decisions.bits - _sigmoid(log_odds))
            map_error = sample_weights * (
                decisions.bits
                - _sigmoid(log_odds + self._corrections.take(map_indices))
            )
            gradient = np.concatenate(
                [
                    np.bincount(gates, mixer_error * values, _N_GATES)
                    for values in inputs
                ]
                + [np.bincount(map_indices, map_error, len(self._corrections))]
            )
            self.squared_gradients += gradient**2
            gradient /= np.sqrt(self.squared_gradients + 1)
            self._weights += _WEIGHT_RATE * gradient[: self._weights.size].reshape(
                self._weights.shape
            )
            self._corrections += _MAP_RATE * gradient[self._weights.size :]

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the cost of encoding each event, in bits."""
        batch_costs = [np.zeros(0)]
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            decisions = BitDecisions(
                events[start : start + _EVENT_BATCH_SIZE], self._code
            )
            _, _, log_odds, map_indices = self._predict(decisions, counted=False)
            error_log_odds = (log_odds + self._corrections.take(map_indices)) * (
                1 - 2 * decisions.bits.view(np.int8)
            )
            batch_costs.append(
                row_sums(
                    np.log2(1 + np.exp(error_log_odds)),
                    lengths_to_offsets(decisions.lengths),
                    np.float64,
                )
            )
        return np.concatenate(batch_costs)

    def _predict(
        self, decisions: BitDecisions, counted: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the mixer inputs, gate, mixed log odds and probability map index for each bit."""
        slot_counts = self._counts.take(decisions.slots, axis=0)
        zeros = slot_counts[..., 0]
        ones = slot_counts[..., 1]
        if counted:
            observed_bits = decisions.bits.astype(np.float32)
            zeros = zeros - (1 - observed_bits)
            ones = ones - observed_bits
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        # Differences between successive contexts are nearly uncorrelated, so the weights converge quickly.
        inputs[1:] = np.diff(inputs, axis=0)
        evidence = np.minimum(
            np.log1p(zeros[-2:] + ones[-2:]), _EVIDENCE_LEVELS - 1
        ).astype(np.int64)
        gates = evidence[0] * _EVIDENCE_LEVELS + evidence[1]
        log_odds = (
            (self._weights + _INITIAL_WEIGHTS).take(gates, axis=1) * inputs
        ).sum(axis=0)
        log_odds = log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        map_indices = decisions.nodes * _MAP_STEPS + (
            2 * log_odds + _MAP_STEPS // 2
        ).astype(np.int64)
        return inputs, gates, log_odds, map_indices


class DirectMappedCostCache:
    """Cache of event costs that keeps the most recently inserted event in each hash bucket."""

    def __init__(self) -> None:
        # All ones is a safe sentinel for empty buckets, since no event follows an end-of-text marker.
        self._events = np.full(
            1 << _REMEMBERED_BITS, np.iinfo(np.uint64).max, np.uint64
        )
        self._costs = np.zeros(1 << _REMEMBERED_BITS, np.float32)

    def remember(self, events: np.ndarray, costs: np.ndarray) -> None:
        buckets = self._cells(events)
        self._events[buckets], self._costs[buckets] = events, costs

    def recall(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's cost (0 on a cache miss) and the indices of the misses."""
        buckets = self._cells(events)
        costs = self._costs.take(buckets)
        misses = np.flatnonzero(self._events.take(buckets) != events)
        costs[misses] = 0
        return costs, misses

    @staticmethod
    def _cells(events: np.ndarray) -> np.ndarray:
        return (events * np.uint64(0x9E3779B97F4A7C15) >> (64 - _REMEMBERED_BITS)).view(
            np.int64
        )


class CostLookupTable:
    """Costs of all given events, in a direct-mapped cache with a binary search fallback for evicted entries."""

    def __init__(self, events: np.ndarray, costs: np.ndarray) -> None:
        self._known = DirectMappedCostCache()
        self._known.remember(events, costs)
        evicted = self._known.recall(events)[1]
        evicted = evicted.take(np.argsort(events.take(evicted)))
        self._events = np.append(events.take(evicted), ~np.uint64(0))
        self._costs = costs.take(evicted)

    def recall(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's cost (0 if it is not in the table) and the indices of the missing events."""
        costs, misses = self._known.recall(events)
        uncached_events = events.take(misses)
        indices = np.searchsorted(self._events, uncached_events)
        found = self._events.take(indices) == uncached_events
        costs[misses[found]] = self._costs.take(indices[found])
        return costs, misses[~found]


class CachedMixer:
    """Mixer wrapper that memoizes event costs in a direct-mapped cache."""

    def __init__(self, mixer: Mixer) -> None:
        self._mixer = mixer
        self._known = DirectMappedCostCache()

    def costs(self, events: np.ndarray) -> np.ndarray:
        costs, misses = self._known.recall(events)
        encoded = pa.array(events.take(misses)).dictionary_encode()
        uncached_events = encoded.dictionary.to_numpy()
        costs[misses] = self._mixer.costs(uncached_events).take(encoded.indices)
        self._known.remember(events[misses], costs[misses])
        return costs


def _flush_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial event counts, clearing the input list before sorting to free its memory."""
    events, frequencies = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    frequencies = frequencies.take(np.argsort(events, kind="stable"))
    events.sort()
    run_starts = np.flatnonzero(np.append(True, events[1:] != events[:-1]))
    return events.take(run_starts), np.add.reduceat(
        frequencies, run_starts, dtype=np.uint32
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
