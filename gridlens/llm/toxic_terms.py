"""Match lexicon terms in texts and classify each match by its context."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlens.llm import arrays
from gridlens.llm.levenshtein import Trie

EVIDENCE_KINDS = ("exact", "misspelled", "aimed", "quoted")

# Quotation marks are replaced with these sentinel tokens so they appear in context windows.
OPEN_QUOTE, CLOSE_QUOTE = "\x01", "\x02"
# In order: opening quotes, closing quotes, non-ASCII punctuation, and symbols that mask a letter.
REWRITES = (
    (r"""(?:^|[\s(\[:])["'“„«‘]""", f" {OPEN_QUOTE} "),
    (r"""["“”»]|['’]\B""", f" {CLOSE_QUOTE} "),
    (r"[\x{80}-\x{bf}\x{2000}-\x{2bff}\x{3000}-\x{303f}\x{1f000}-\x{1faff}]", " "),
    (r"\b[*@$]\b", "_"),
)
# Normalize leetspeak digits to the letters they stand for.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() or chr(b) in f"_{OPEN_QUOTE}{CLOSE_QUOTE}" else 0
    for b in range(256)
).translate(bytes.maketrans(b"013457", b"oieast"))

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your youre yourself du dich dein deine ihr tu toi vous votre tú eres usted"
)
REPORTING_WORDS = (
    "said says called calls calling wrote quoted word term insult slur "
    "sagte nannte schrieb wort dit traité écrit mot dijo llamó escribió palabra"
)
CUE_WINDOW, QUOTE_WINDOW = 4, 12
# Only terms of at least this weight are reliable enough to match at an edit distance above one.
MIN_WEIGHT_FOR_TWO_EDITS = 0.6
# Longer texts have more chance matches, so a term's clean rate counts once per this many words.
WORDS_PER_CHANCE = 100


def tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split texts into lowercase words and quotation mark tokens."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in REWRITES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokens = arrays.split_words(texts.cast(pa.binary()).to_pylist(), WORD_BYTES)
    return tokens._replace(vocabulary=tokens.vocabulary.cast(pa.string()))


@dataclass(frozen=True)
class Lexicon:
    """Terms and stems weighted from 0 to 1, and an allowlist of words exempt from fuzzy matching.

    ``innocence`` is a term's clean rate: the clean fraction of the texts containing it (default 0).
    """

    weights: dict[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    innocence: dict[str, float] = field(default_factory=dict)

    def weigh(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's weight and clean rate, and whether it is a misspelled term.

        Values come from the highest-weighted exact match, or else the highest-weighted fuzzy match.
        """
        exact, fuzzy = np.zeros((2, len(vocabulary), 2))
        matches = Trie(self.weights).matches(vocabulary.to_pylist())
        for term, word_ids, edits in sorted(
            matches, key=lambda m: (self.weights[m[0]], m[0])
        ):
            stats = self.weights[term], self.innocence.get(term, 0.0)
            exact[word_ids[edits == 0]] = stats
            fuzzy[
                word_ids[(edits < 2) | (self.weights[term] >= MIN_WEIGHT_FOR_TWO_EDITS)]
            ] = stats
        is_misspelled = (
            (fuzzy[:, 0] > 0)
            & (exact[:, 0] == 0)
            & ~_vocabulary_mask(vocabulary, self.harmless)
        )
        return *np.where(is_misspelled, fuzzy.T, exact.T), is_misspelled

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total weight per kind in ``EVIDENCE_KINDS``, and its matched words.

        Repeats are less informative than distinct words, so n uses of a word count as sqrt(n).
        """
        tokens = tokenize(texts)
        weights, clean_rates, is_misspelled = self.weigh(tokens.vocabulary)
        hits = np.flatnonzero((weights > 0)[tokens.ids])
        doc_idx = np.searchsorted(tokens.word_bounds, hits, "right") - 1
        word_ids = tokens.ids[hits]
        length_penalty = (
            clean_rates[word_ids]
            * np.diff(tokens.word_bounds)[doc_idx]
            / WORDS_PER_CHANCE
        )
        pair_ids = np.unique(doc_idx * len(weights) + word_ids, return_inverse=True)[1]
        hit_weights = (
            weights[word_ids]
            / (1 + length_penalty)
            / np.sqrt(np.bincount(pair_ids)[pair_ids])
        )
        quote_scores, is_targeted = _score_context(tokens, hits, doc_idx)
        abuse = hit_weights * (1 - quote_scores)
        is_exact = ~is_misspelled[word_ids]
        signals = (
            abuse * is_exact,
            abuse * ~is_exact,
            abuse * is_targeted,
            hit_weights * quote_scores,
        )
        sums = np.column_stack(
            [np.bincount(doc_idx, signal, len(texts)) for signal in signals]
        )
        bounds = np.searchsorted(hits, tokens.word_bounds)
        return sums, arrays.list_array(tokens.vocabulary.take(word_ids), bounds)


def _vocabulary_mask(vocabulary: pa.Array, words) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(words, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _score_context(
    tokens: arrays.TokenizedTexts, hits: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each hit's quotation score from 0 to 1, and whether it targets the reader."""
    doc_start = tokens.word_bounds[doc_idx, None]
    doc_end = tokens.word_bounds[doc_idx + 1, None]

    def distance_to(cues: str, direction: int, window: int) -> np.ndarray:
        steps = np.arange(1, window + 1)
        positions = hits[:, None] + direction * steps
        is_cue = _vocabulary_mask(tokens.vocabulary, cues.split(" "))[
            tokens.ids.take(positions, mode="clip")
        ]
        return np.where(
            is_cue & (positions >= doc_start) & (positions < doc_end), steps, np.inf
        ).min(axis=1)

    has_open_quote = distance_to(OPEN_QUOTE, -1, QUOTE_WINDOW) < distance_to(
        CLOSE_QUOTE, -1, QUOTE_WINDOW
    )
    has_close_quote = distance_to(CLOSE_QUOTE, 1, QUOTE_WINDOW) < distance_to(
        OPEN_QUOTE, 1, QUOTE_WINDOW
    )
    is_reported = np.isfinite(distance_to(REPORTING_WORDS, -1, CUE_WINDOW))
    target_distance = np.minimum(
        *(distance_to(SECOND_PERSON_WORDS, side, CUE_WINDOW) for side in (-1, 1))
    )
    return np.where(
        has_open_quote & has_close_quote, 1, 0.75 * is_reported
    ), np.isfinite(target_distance)
