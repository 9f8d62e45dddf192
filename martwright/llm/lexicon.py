"""Fuzzy-match words against a lexicon of terms.

Each word has a bit-parallel Levenshtein automaton with one bit per state (Wu and Manber, 1992). Its intersection with
the term trie is traversed breadth-first for a batch of words at once, and a branch is pruned as soon as the automaton
has no active state on it. Each word is therefore compared only with the few terms that have a similar prefix.
"""

from collections.abc import Sequence

import numpy as np

from martwright.llm.words import concat_ranges

MAX_TERM_LENGTH = 28
MAX_EDITS = 2
# Suffix that marks a term as a stem, which matches every word with that exact prefix.
STEM_WILDCARD = "*"

# Leetspeak characters and the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_WORD_BATCH_SIZE = 2048


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(STEM_WILDCARD)
        else 1 if len(term) < 9 else MAX_EDITS
    )


class Lexicon:
    """A trie of lowercase terms, stored as flat arrays with nodes in breadth-first order."""

    def __init__(self, terms: Sequence[str]):
        literals = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LENGTH for literal in literals):
            raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} characters.")
        prefixes = sorted(
            {"", *(word[:end] for word in literals for end in range(len(word) + 1))}
        )
        node_by_prefix = {
            prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))
        }
        alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(literals))), 1)
        }
        self._letters = np.array(
            [alphabet.get(prefix[-1:], 0) for prefix in node_by_prefix]
        )
        self._children = np.bincount(
            [node_by_prefix[prefix[:-1]] for prefix in node_by_prefix if prefix],
            minlength=len(node_by_prefix),
        )
        self._first_child = 1 + np.cumsum(self._children) - self._children

        letter_id_by_char = {
            **{
                char: alphabet.get(letter, 0) for char, letter in _LEETSPEAK_MAP.items()
            },
            **alphabet,
        }
        self._letter_of_code_point = np.zeros(
            max(map(ord, letter_id_by_char)) + 2, np.intp
        )
        self._letter_of_code_point[list(map(ord, letter_id_by_char))] = list(
            letter_id_by_char.values()
        )
        self._alphabet_size = len(alphabet) + 1

        self._edits_allowed = np.array([max_edit_distance(term) for term in terms], int)
        self._term_at, self._stem_at = np.full((2, len(node_by_prefix)), -1)
        # Per node: the maximum edit distance allowed in its subtree, and a bitmask of word lengths that could match.
        self._reach = np.zeros(len(node_by_prefix), np.intp)
        self._lengths = np.zeros(len(node_by_prefix), np.uint32)
        for term_idx, (term, literal) in enumerate(zip(terms, literals)):
            is_stem = term != literal
            edits = max_edit_distance(term)
            (self._stem_at if is_stem else self._term_at)[
                node_by_prefix[literal]
            ] = term_idx
            path = [node_by_prefix[literal[:end]] for end in range(len(literal) + 1)]
            max_length = (
                MAX_TERM_LENGTH + MAX_EDITS + 1 if is_stem else len(literal) + edits
            )
            self._reach[path] = np.maximum(self._reach[path], edits)
            self._lengths[path] |= np.uint32(
                (2 << max_length) - (1 << len(literal) - edits)
            )

    def _accepted(self, words: np.ndarray) -> list[np.ndarray]:
        """Return arrays whose rows hold the word index, edit distance and term index of every accepted match."""
        letters = self._letter_of_code_point.take(
            words.view(np.uint32).reshape(len(words), -1), mode="clip"
        )
        lengths = np.strings.str_len(words).astype(np.uint32)
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.intp)
        position_masks = np.zeros((len(words), self._alphabet_size), np.uint32)
        for position in range(lengths.max()):
            position_masks[word_idx, letters[:, position]] |= np.uint32(2 << position)
        final_state = np.uint32(1) << lengths
        # Bit i of states[e] is set if the current trie prefix is within e edits of the word's first i letters.
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        matches = []
        while len(word_idx):
            parent = np.repeat(np.arange(len(node)), self._children[node])
            word_idx, node = word_idx[parent], concat_ranges(
                self._first_child[node], self._children[node]
            )
            candidates = np.flatnonzero(
                self._lengths[node] & final_state[word_idx] != 0
            )
            word_idx, node, parent = (
                word_idx[candidates],
                node[candidates],
                parent[candidates],
            )

            match_mask = position_masks[word_idx, self._letters[node]]
            prev_states = [row[parent] for row in states]
            states = [prev_states[0] << 1 & match_mask]
            for edits in range(1, MAX_EDITS + 1):
                states.append(
                    prev_states[edits] << 1 & match_mask
                    | prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[-1]) << 1
                )

            terminals = np.flatnonzero(self._term_at[node] >= 0)
            distance = sum(
                row[terminals] & final_state[word_idx[terminals]] == 0 for row in states
            )
            term_idx = self._term_at[node[terminals]]
            matches.append(
                np.stack([word_idx[terminals], distance, term_idx])[
                    :, distance <= self._edits_allowed[term_idx]
                ]
            )
            stems = np.flatnonzero((self._stem_at[node] >= 0) & (states[0] != 0))
            matches.append(
                np.stack(
                    [word_idx[stems], np.zeros_like(stems), self._stem_at[node[stems]]]
                )
            )

            active = np.flatnonzero(
                sum((row == 0).view(np.int8) for row in states) <= self._reach[node]
            )
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [row[active] for row in states],
            )
        return matches

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each lowercase word's nearest term index (lowest on ties, -1 if none) and its edit distance."""
        best_terms = np.full(len(words), -1)
        edit_distances = np.zeros(len(words), int)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            # Truncation is safe: longer words can only match a stem, which depends only on the prefix.
            batch = np.array(
                words[start : start + _WORD_BATCH_SIZE],
                f"U{MAX_TERM_LENGTH + MAX_EDITS + 1}",
            )
            matches = np.concatenate(self._accepted(batch), axis=1)
            matches = matches[:, np.lexsort(matches[::-1])]
            word_idx, distance, term_idx = matches[
                :, np.unique(matches[0], return_index=True)[1]
            ]
            best_terms[start + word_idx], edit_distances[start + word_idx] = (
                term_idx,
                distance,
            )
        return best_terms, edit_distances
