"""Fuzzy-match batches of words against a lexicon within a bounded edit distance.

Each word has a Levenshtein automaton, stored as one state bitset per edit distance (Wu and Manber,
"Fast Text Searching Allowing Errors", 1992). All automata traverse the lexicon trie together. An
automaton with no active states is dropped, and a branch is pruned when no automata remain.
Transposing two adjacent characters counts as one edit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import offsets

# A word's states must fit in 32 bits, and a word may be two characters longer than its match.
MAX_TERM_CHARS = 28
_WORD_BATCH_SIZE = 1 << 16


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    term: int = -1
    edits: int = 0
    """Maximum edit distance allowed by any term in this subtree."""


class LexiconTrie:
    """A prefix tree of lexicon terms that supports fuzzy matching."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"A term must have 1 to {MAX_TERM_CHARS} characters.")
        self._edits = [max_edit_distance(term) for term in terms]
        alphabet = sorted(set(map(ord, "".join(terms))))
        # Character ids start at 1; all characters outside the lexicon's alphabet map to 0.
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._root = _TrieNode()
        for term_id, term in enumerate(terms):
            node = self._root
            for char_id in self._letters[list(map(ord, term))].tolist():
                node = node.children.setdefault(char_id, _TrieNode())
                node.edits = max(node.edits, self._edits[term_id])
            node.term = term_id

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term and the edit distance to it.

        Ties resolve to the lowest index. Both values are -1 if no term matches.
        """
        stride = len(self._edits) + 1
        best_matches = np.full(len(words), 3 * stride)
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(lengths <= MAX_TERM_CHARS + 2)
        batch_size = _WORD_BATCH_SIZE * 64 // max(int(self._letters.max()), 64)
        for start in range(0, len(eligible), batch_size):
            batch = eligible[start : start + batch_size]
            for matched, term_id, edits in self._walk(
                words.take(batch), lengths[batch]
            ):
                np.minimum.at(best_matches, batch[matched], edits * stride + term_id)
        edits, term_ids = np.divmod(best_matches, stride)
        return np.where(edits < 3, term_ids, -1), np.where(edits < 3, edits, -1)

    def _walk(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Traverse the trie, yielding matches as (word indices, term index, edits).

        Bit ``i`` of ``states[e]`` is set if the word's first ``i`` characters are within ``e``
        edits of the current trie prefix.
        """
        char_masks = self._letter_places(words, lengths)
        accept_masks = (1 << lengths).astype(np.uint32)
        initial = np.repeat(
            np.array([[0b1], [0b11], [0b111]], np.uint32), len(words), axis=1
        )
        stack = [(self._root, np.arange(len(words)), initial, np.zeros_like(initial))]
        while stack:
            node, active, states, swaps = stack.pop()
            if node.term >= 0:
                for edits in range(self._edits[node.term] + 1):
                    yield active[
                        states[edits] & accept_masks[active] > 0
                    ], node.term, edits
            for char_id, child in node.children.items():
                mask = char_masks[char_id].take(active)
                old = states[: child.edits + 1]
                shifted = old << 1
                new = shifted & mask
                for e in range(child.edits):
                    edited = old[e] | shifted[e] | new[e] << 1 | swaps[e] & mask << 1
                    new[e + 1] |= edited
                if len(viable := new[-1].nonzero()[0]):
                    next_swaps = shifted.take(viable, axis=1) << 1 & mask.take(viable)
                    stack.append(
                        (
                            child,
                            active.take(viable),
                            new.take(viable, axis=1),
                            next_swaps,
                        )
                    )

    def _letter_places(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a position bitmask for each character and word.

        Bit ``i`` is set if the character occurs at position ``i`` (1-based) in the word.
        """
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        word_ids = np.repeat(np.arange(len(words)), lengths)
        bits = (2 << (np.arange(len(code_points)) - offsets(lengths)[word_ids])).astype(
            np.uint32
        )
        masks = np.zeros((self._letters.max() + 1) * len(words), np.uint32)
        np.add.at(
            masks,
            self._letters.take(code_points, mode="clip") * len(words) + word_ids,
            bits,
        )
        return masks.reshape(-1, len(words))
