"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern is a chain of states, one bit each, and the chains are packed contiguously into 64-bit words.
One shift and two masks per input byte advance all patterns, vectorized with numpy over a batch of texts.

In a pattern, `*` matches any sequence of characters except `/`, `**` matches any sequence, `?` matches one character
except `/`, and a backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hooplake.llm.arrays import sizes_to_offsets

_STATE_WORDS_PER_BATCH = 1 << 16
_BYTES = np.arange(256)
_NONE, _ANY = _BYTES < 0, _BYTES >= 0
_NOT_SLASH = _BYTES != ord("/")
_CONTINUATION = _BYTES >> 6 == 0b10


def escape_wildcards(text: str) -> str:
    """Return a pattern that matches `text` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


def _iter_state_transitions(pattern: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two byte masks per state: one for the transition from the previous state, and one for the self-loop."""
    entry_mask, loop_mask = _NONE, _NONE
    for token in re.findall(r"\\.|\*\*|.", pattern, re.DOTALL):
        if token in ("*", "**"):
            loop_mask = loop_mask | (_NOT_SLASH if token == "*" else _ANY)
        elif token == "?":
            yield entry_mask, loop_mask
            entry_mask = _NOT_SLASH & ~_CONTINUATION
            loop_mask = _CONTINUATION
        else:
            for byte in token[-1].encode():
                yield entry_mask, loop_mask
                entry_mask, loop_mask = _BYTES == byte, _NONE
    yield entry_mask, loop_mask


class WildcardAutomaton:
    """Shift-And automaton for a list of glob patterns. Uses 64 bytes of memory per pattern byte."""

    def __init__(self, patterns: Sequence[str]):
        num_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._enters, self._keeps = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        state, start_states = 0, []
        for pattern in patterns:
            start_states.append(state)
            # A pattern's start state has no entry transition, so no bits carry over from the previous pattern.
            self._initial[state // 64] |= np.uint64(1 << state % 64)
            for entry_mask, loop_mask in _iter_state_transitions(pattern):
                word_index = state // 64
                bit = np.uint64(1 << state % 64)
                self._enters[entry_mask, word_index] |= bit
                self._keeps[loop_mask, word_index] |= bit
                state += 1
            self._final[word_index] |= bit
        self._starts = np.array(start_states)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1. Null texts are treated as empty."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        lengths = pc.binary_length(texts).to_numpy()
        sorted_indices = np.argsort(-lengths, kind="stable")
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._initial), 1)
        for start in range(0, len(texts), batch_size):
            batch_indices = sorted_indices[start : start + batch_size]
            data = np.frombuffer(
                texts.take(batch_indices).buffers()[2] or b"", np.uint8
            )
            matches[batch_indices] = self._first_final(
                self._simulate(data, lengths[batch_indices])
            )
        return matches

    def _simulate(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the active states after consuming each text. `data` holds the texts concatenated, longest first."""
        offsets = sizes_to_offsets(lengths)
        states = np.tile(self._initial, (len(lengths), 1))
        for position, num_unfinished in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            current = states[:num_unfinished]
            input_bytes = data[offsets[:num_unfinished] + position]
            shifted = current << np.uint64(1)
            shifted[:, 1:] |= current[:, :-1] >> np.uint64(63)
            current &= self._keeps[input_bytes]
            current |= shifted & self._enters[input_bytes]
        return states

    def _first_final(self, states: np.ndarray) -> np.ndarray:
        accepting_states = states & self._final
        word_indices = (accepting_states != 0).argmax(axis=1)
        bits = accepting_states[np.arange(len(accepting_states)), word_indices]
        lowest_states = word_indices * 64 + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(
            bits != 0, np.searchsorted(self._starts, lowest_states, "right") - 1, -1
        )
