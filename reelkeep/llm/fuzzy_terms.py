"""Fuzzy matching of words to terms using a Levenshtein automaton intersected with a trie.

Each DFA state is the set of trie nodes reachable from the input so far, each with its minimum edit
distance. States are built lazily and cached, after which matching costs one table lookup per
character, regardless of the number of terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkeep.llm.arrays import lengths_to_offsets, from_string_array

NO_TERM = -1
_DEAD, _START = 0, 1
# The state cache is cleared once it holds more than this many trie node references.
_MAX_CACHED_NODES = 1_000_000


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, lower for short terms to limit false positives."""
    return (len(term) >= 4) + (len(term) >= 9)


@dataclass(eq=False)
class _TrieNode:
    """A term prefix. ``budget`` is the maximum edit distance allowed by any term with it."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int = NO_TERM


# (trie node, edits so far, character required to complete a pending transposition or "").
_NfaState = tuple[_TrieNode, int, str]


def _add_epsilon_closure(
    node: _TrieNode, edits: int, min_edits: dict[_TrieNode, int]
) -> None:
    """Add a node to ``min_edits``, along with the descendants reachable through deletions."""
    if edits < min_edits.get(node, node.budget + 1):
        min_edits[node] = edits
        for child in node.children.values():
            _add_epsilon_closure(child, edits + 1, min_edits)


def _advance_state(state: frozenset[_NfaState], char: str) -> frozenset[_NfaState]:
    min_edits: dict[_TrieNode, int] = {}
    transpositions = []
    for node, edits, pending_char in state:
        if pending_char:
            if pending_char == char:
                _add_epsilon_closure(node, edits, min_edits)
            continue
        _add_epsilon_closure(node, edits + 1, min_edits)
        for expected, child in node.children.items():
            _add_epsilon_closure(child, edits + (expected != char), min_edits)
            if (grandchild := child.children.get(char)) and edits < grandchild.budget:
                transpositions.append((grandchild, edits + 1, expected))
    return frozenset(
        [*((node, edits, "") for node, edits in min_edits.items()), *transpositions]
    )


class TermMatcher:
    """Finds a word's nearest term by insertions, deletions, substitutions and transpositions."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._allowed = [allowed_edits(term) for term in terms]
        self._root = _TrieNode(budget=max(self._allowed, default=0))
        for term_index, term in enumerate(terms):
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, self._allowed[term_index])
            node.term = term_index
        self._alphabet = np.array(sorted(map(ord, set("".join(terms)))), np.uint32)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term index (or ``NO_TERM``) and edit count. Earlier terms win ties."""
        if self._listed_nodes > _MAX_CACHED_NODES:
            self._forget_states()
        text = from_string_array(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        position = 0
        while len(active := active[offsets[active] + position < offsets[active + 1]]):
            states[active] = self._step(
                states[active], code_points[offsets[active] + position]
            )
            active = active[states[active] != _DEAD]
            position = position + 1
        edits, terms = np.array(self._verdicts)[states].T
        return terms, edits

    def _step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        # Characters outside the terms' alphabet are equivalent, so they share transitions.
        code_points = np.where(np.isin(code_points, self._alphabet), code_points, 0)
        transitions = pa.array(states << 32 | code_points).dictionary_encode()
        targets = [
            self._follow(transition)
            for transition in transitions.dictionary.to_pylist()
        ]
        return np.array(targets)[transitions.indices.to_numpy()]

    def _follow(self, transition: int) -> int:
        if transition not in self._moves:
            state_id, code_point = divmod(transition, 2**32)
            self._moves[transition] = self._number(
                _advance_state(self._states[state_id], chr(code_point))
            )
        return self._moves[transition]

    def _number(self, state: frozenset[_NfaState]) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._listed_nodes += len(state)
            accepted = [
                (edits, node.term)
                for node, edits, pending_char in state
                if node.term != NO_TERM
                and not pending_char
                and edits <= self._allowed[node.term]
            ]
            self._verdicts.append(min(accepted, default=(0, NO_TERM)))
        return self._numbers[state]

    def _forget_states(self) -> None:
        self._states: list[frozenset[_NfaState]] = []
        self._numbers: dict[frozenset[_NfaState], int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._moves: dict[int, int] = {}
        self._listed_nodes = 0
        min_edits: dict[_TrieNode, int] = {}
        _add_epsilon_closure(self._root, 0, min_edits)
        self._number(frozenset())
        self._number(frozenset((node, edits, "") for node, edits in min_edits.items()))
