"""Fuzzy lexicon lookup with bounded edit distance."""

from __future__ import annotations

from collections.abc import Mapping

# Automaton state: the trie nodes reachable from the input so far, each with its minimum edit distance.
State = frozenset[tuple[int, int]]
MAX_CACHED_TRANSITIONS = 200_000


class FuzzyLexicon:
    """Fuzzy matcher that intersects a Levenshtein automaton with a trie of all terms (Schulz and Mihov 2002).

    ``allowed_edits`` maps each term to its maximum number of insertions, deletions and substitutions. The automaton is
    determinized lazily, so each character usually costs one dictionary lookup regardless of lexicon size, and most
    words are rejected after three or four characters.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed_edits = allowed_edits
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [max(allowed_edits.values(), default=0)]
        self._terms: dict[int, str] = {}
        for term, edits in allowed_edits.items():
            node = 0
            for char in term:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._most_edits.append(0)
                node = self._children[node][char]
                self._most_edits[node] = max(self._most_edits[node], edits)
            self._terms[node] = term
        self._start = self._with_deletions([(0, 0)])
        self._moves: dict[tuple[State, str], State] = {}
        self._states: dict[State, State] = {}

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest term within its edit limit, or ``None``.

        Ties are broken lexicographically.
        """
        state = self._start
        for char in word:
            next_state = self._moves.get((state, char))
            state = self._move(state, char) if next_state is None else next_state
            if not state:
                return None
        candidates = (
            (edits, self._terms[node]) for node, edits in state if node in self._terms
        )
        return min(
            (
                (edits, term)
                for edits, term in candidates
                if edits <= self._allowed_edits[term]
            ),
            default=None,
        )

    def _move(self, state: State, char: str) -> State:
        if len(self._moves) >= MAX_CACHED_TRANSITIONS:
            self._moves.clear()
            self._states.clear()
        frontier = []
        for node, edits in state:
            children = self._children[node]
            if char in children:
                frontier.append((children[char], edits))
            if edits < self._most_edits[node]:
                frontier.extend(
                    (next_node, edits + 1) for next_node in (node, *children.values())
                )
        next_state = self._with_deletions(frontier)
        next_state = self._moves[state, char] = self._states.setdefault(
            next_state, next_state
        )
        return next_state

    def _with_deletions(self, frontier: list[tuple[int, int]]) -> State:
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    frontier.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return frozenset(min_edits.items())
