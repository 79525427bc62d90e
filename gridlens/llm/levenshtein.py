"""Vectorised fuzzy matching of words against a lexicon.

Each word has a Levenshtein automaton, stored as one bitmask per edit count (Wu and Manber, 1992):
bit i is set if the input so far matches the word's first i letters. All automata traverse the
lexicon's trie together, and a branch is pruned as soon as none of them is active. A transposition
of two adjacent letters counts as one edit.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Suffix that marks a term as a stem, which matches words by exact prefix.
STEM_MARK = "*"
MASK_BITS = 32
MAX_TERM_LETTERS = MASK_BITS - 4


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term.

    Short terms must match exactly to avoid false positives. Stems and terms too long for the
    bitmask also allow no edits.
    """
    if term.endswith(STEM_MARK) or not 4 <= len(term) <= MAX_TERM_LETTERS:
        return 0
    return 1 if len(term) < 9 else 2


class Trie:
    """A trie node holding the lexicon terms that share a prefix."""

    def __init__(self, terms: Iterable[str] = ()):
        self.children: dict[str, Trie] = {}
        self.ending_here: list[str] = []
        self.max_edits, self._long_terms = 0, []
        for term in terms:
            if len(term) > MAX_TERM_LETTERS:
                self._long_terms.append(term)
            else:
                self._add(term, term.removesuffix(STEM_MARK))

    def _add(self, term: str, suffix: str) -> None:
        self.max_edits = max(self.max_edits, allowed_edits(term))
        if suffix:
            self.children.setdefault(suffix[0], Trie())._add(term, suffix[1:])
        else:
            self.ending_here.append(term)

    def matches(
        self, words: Sequence[str]
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield tuples of a term, the indices of its matching words and their edit distances."""
        automata = _Automata(words)
        states = [
            np.full(len(words), (2 << e) - 1, np.uint32)
            for e in range(self.max_edits + 1)
        ]
        swaps = [np.zeros(len(words), np.uint32)] * self.max_edits
        yield from self._intersect(automata, np.arange(len(words)), states, swaps)
        long_words = {
            word for word in words if self._long_terms and len(word) >= MAX_TERM_LETTERS
        }
        for term in self._long_terms:
            is_match = str.startswith if term.endswith(STEM_MARK) else str.__eq__
            matched_words = {
                word
                for word in long_words
                if is_match(word, term.removesuffix(STEM_MARK))
            }
            indices = np.flatnonzero(
                [word in matched_words for word in words] if matched_words else []
            )
            yield term, indices, np.zeros(len(indices), int)

    def _intersect(
        self,
        automata: "_Automata",
        active_indices: np.ndarray,
        states: list,
        swaps: list,
    ):
        for term in self.ending_here:
            accept_mask = (
                states[0]
                if term.endswith(STEM_MARK)
                else automata.accepting[active_indices]
            )
            distances = sum(
                state & accept_mask == 0 for state in states[: allowed_edits(term) + 1]
            )
            is_match = distances <= allowed_edits(term)
            yield term, active_indices[is_match], distances[is_match]
        for letter, child in self.children.items():
            max_edits = child.max_edits
            next_states, next_swaps = automata.step(
                letter, active_indices, states[: max_edits + 1], swaps[:max_edits]
            )
            still_active = np.flatnonzero(next_states[-1])
            if len(still_active):
                masks = (
                    [mask[still_active] for mask in group]
                    for group in (next_states, next_swaps)
                )
                yield from child._intersect(
                    automata, active_indices[still_active], *masks
                )


class _Automata:
    def __init__(self, words: Sequence[str]):
        padded = np.array(words, f"U{MASK_BITS}")
        self._letters = padded.view(np.uint32)
        self._places: dict[str, np.ndarray] = {}
        # A word that fills the bitmask has no accepting state; it is too long to match a full term.
        self.accepting = (1 << np.strings.str_len(padded)).astype(np.uint32)

    def step(
        self, letter: str, active_indices: np.ndarray, states: list, swaps: list
    ) -> tuple[list, list]:
        """Advance the active automata by one letter and return the next states and pending swaps.

        Transitions cover matches, insertions, substitutions, deletions and completed swaps
        (transpositions). A swap is pending if the letter matches one position ahead in the word.
        """
        if letter not in self._places:
            packed = np.packbits(self._letters == ord(letter), bitorder="little")
            self._places[letter] = packed.view("<u4")
        match_masks = self._places[letter][active_indices]
        next_states = [(states[0] & match_masks) << 1]
        for fewer_edits_state, state, swap in zip(states, states[1:], swaps):
            without_swap = (
                (state & match_masks) | fewer_edits_state | next_states[-1]
            ) << 1 | fewer_edits_state
            next_states.append(without_swap | (swap & match_masks) << 2)
        return next_states, [
            fewer_edits_state & match_masks >> 1 for fewer_edits_state in states[:-1]
        ]
