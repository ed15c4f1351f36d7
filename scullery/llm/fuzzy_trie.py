"""Fuzzy-match words against a lexicon by traversing a trie with Levenshtein automata."""

from collections.abc import Sequence

import numpy as np

from scullery.llm.ragged import Ragged

MAX_EDITS = 2
MAX_TERM_LENGTH = 28

_WORD_BATCH_SIZE = 2048


def get_max_edits(term: str) -> int:
    """Return the edit distance limit: 0 for short terms (too close to ordinary words) and stems (already loose)."""
    return 0 if term.endswith("*") or len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyTrie:
    """A trie whose terms match words within their edit distance limit. A ``stem*`` term matches by prefix.

    Each word's automaton has states (characters consumed, edits used), stored as one bitset per
    edit count. It consumes each branch of the trie, which is pruned once no state is active.
    Each step is vectorized across thousands of automata.
    """

    def __init__(self, terms: Sequence[str]):
        if any(
            not 0 < len(term.removesuffix("*")) <= MAX_TERM_LENGTH for term in terms
        ):
            raise ValueError(f"a term has 1 to {MAX_TERM_LENGTH} characters")
        self._alphabet = np.array(sorted({0, *map(ord, "".join(terms))}), np.uint32)
        children = [{}]
        labels = [0]
        edit_budgets = [MAX_EDITS]
        terminal_nodes = []
        for term in terms:
            node = 0
            for character in term.removesuffix("*"):
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
                    labels.append(ord(character))
                    edit_budgets.append(0)
                edit_budgets[node] = max(edit_budgets[node], get_max_edits(term))
            terminal_nodes.append(node)
        self._children = Ragged.of_lists(
            [list(edges.values()) for edges in children], np.int64
        )
        self._labels = np.searchsorted(self._alphabet, labels)
        self._budgets = np.array(edit_budgets)
        terminal_nodes = np.array(terminal_nodes, np.int64)
        self._terms = Ragged.of_lengths(
            np.argsort(terminal_nodes, kind="stable"),
            np.bincount(terminal_nodes, minlength=len(children)),
        )
        self._is_stem = np.array([term.endswith("*") for term in terms], bool)
        self._allowed = np.array([get_max_edits(term) for term in terms], np.int64)

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return one (word index, term index, edit distance) row per match."""
        results = [np.empty((0, 3), np.int64)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            results += [
                hits + [start, 0, 0]
                for hits in self._walk(words[start : start + _WORD_BATCH_SIZE])
            ]
        return np.vstack(results)

    def _walk(self, words: Sequence[str]) -> list[np.ndarray]:
        char_masks, accept_bits = self._automata(words)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint32
        )[:, None] & (2 * accept_bits - 1)
        results = []
        while len(word_ids):
            children = self._children.take(nodes)
            parents = children.owners()
            word_ids = word_ids[parents]
            nodes = children.values
            prev_states = states.take(parents, axis=1)
            states = (prev_states << 1) & char_masks[word_ids, self._labels[nodes]]
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            states &= 2 * accept_bits[word_ids] - 1
            active = np.flatnonzero(states[self._budgets[nodes], np.arange(len(nodes))])
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            node_terms = self._terms.take(nodes)
            indices = node_terms.owners()
            term_ids = node_terms.values
            accept_masks = np.where(
                self._is_stem[term_ids],
                2 * accept_bits[word_ids[indices]] - 1,
                accept_bits[word_ids[indices]],
            )
            distances = (states[:, indices] & accept_masks == 0).sum(axis=0)
            results.append(
                np.column_stack([word_ids[indices], term_ids, distances])[
                    distances <= self._allowed[term_ids]
                ]
            )
        return results

    def _automata(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Build each word's position bitmask per alphabet character, and its accepting-state bit.

        A word longer than the bitmask exceeds the edit limit of every full term, so it can only match stems.
        """
        max_length = MAX_TERM_LENGTH + MAX_EDITS + 1
        code_points = (
            np.array(words, f"U{max_length}")
            .view(np.uint32)
            .reshape(len(words), max_length)
        )
        lengths = np.minimum(np.fromiter(map(len, words), np.uint32), max_length)
        char_masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        for position in range(int(lengths.max())):
            char_ids = (
                np.searchsorted(self._alphabet, code_points[:, position], "right") - 1
            )
            in_alphabet = np.flatnonzero(
                self._alphabet[char_ids] == code_points[:, position]
            )
            char_masks[in_alphabet, char_ids[in_alphabet]] |= np.uint32(2 << position)
        return char_masks, np.uint32(1) << lengths
