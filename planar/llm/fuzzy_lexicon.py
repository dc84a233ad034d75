"""Match words against a lexicon with one spelling mistake, by a single automaton.

The terms form a trie. Running a Levenshtein automaton of distance one through the trie
gives sets of (trie node, mistakes so far); each reachable set becomes one state of a
table. A word is then looked up by following the table, and a whole batch of words
advances one character at a time as an array. Most words leave the lexicon after a few.
"""

from __future__ import annotations

import numpy as np

#: Terms of fewer characters must match exactly: too many harmless words are one edit away.
MIN_FUZZY = 5
DEAD = 0


class FuzzyLexicon:
    """Finds which term a word is, or is one insertion, deletion or replacement away from."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t})
        #: Character 0 stands for every character that no term has.
        self.code_of = {c: i + 1 for i, c in enumerate(letters)}
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy: list[bool] = [False]
        for i, term in enumerate(terms):
            node = 0
            for c in map(self.code_of.get, term):
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][c]
                fuzzy[node] |= len(term) >= MIN_FUZZY
            ends[node] = i
        fuzzy[0] = any(len(t) >= MIN_FUZZY for t in terms)

        def close(state: dict[int, int]) -> frozenset[tuple[int, int]]:
            """Add the nodes reached by leaving out one character of a term."""
            for node, errors in list(state.items()):
                if not errors:
                    for child in children[node].values():
                        if fuzzy[child]:
                            state.setdefault(child, 1)
            return frozenset(state.items())

        start = close({0: 0})
        states, order = {frozenset(): DEAD, start: 1}, [frozenset(), start]
        table = [[DEAD] * (len(letters) + 1)]
        at = 1
        while at < len(order):
            row = []
            # Replacing or inserting a character leads to the same nodes whatever the character is.
            edited: dict[int, int] = {}
            for node, errors in order[at]:
                if not errors:
                    if fuzzy[node]:
                        edited[node] = 1
                    edited.update((child, 1) for child in children[node].values() if fuzzy[child])
            for c in range(len(letters) + 1):
                state = dict(edited)
                for node, errors in order[at]:
                    if c in children[node]:
                        child = children[node][c]
                        state[child] = min(errors, state.get(child, 1))
                key = close(state)
                if key not in states:
                    states[key] = len(order)
                    order.append(key)
                row.append(states[key])
            table.append(row)
            at += 1
        self.table = np.array(table, dtype=np.int32)
        self.term = np.full(len(order), -1, dtype=np.int32)
        self.errors = np.zeros(len(order), dtype=np.int8)
        for i, state in enumerate(order):
            final = [(errors, ends[node]) for node, errors in state if node in ends and (not errors or len(terms[ends[node]]) >= MIN_FUZZY)]
            if final:
                self.errors[i], self.term[i] = min(final)

    def alphabet(self) -> np.ndarray:
        """Code of every character up to the last one that a term has."""
        codes = np.zeros(max(map(ord, self.code_of), default=0) + 2, dtype=np.int32)
        for c, code in self.code_of.items():
            codes[ord(c)] = code
        return codes

    def find(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term (or -1) and mistakes of each word, given as spans of an array of character codes."""
        state = np.ones(len(starts), dtype=np.int32)
        live, at = np.arange(len(starts)), starts.copy()
        while len(live):
            more = at < ends[live]
            live, at = live[more], at[more]
            state[live] = self.table[state[live], codes[at]]
            alive = state[live] != DEAD
            live, at = live[alive], at[alive] + 1
        return self.term[state], self.errors[state]
