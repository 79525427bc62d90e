"""Synthetic corpora and brute-force reference implementations of the exact operators."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Synthetic texts covering blanks, nulls, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ONE",
    "É é ß\x0bİ",
    "😀 " * 30,
    "a\0b " * 20,
    "\n\n",
]


def make_random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random nonsense words; each word id always maps to the same word."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(ascii_lowercase[int(d) * 2] for d in str(n * 7)) for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_corpus_with_duplicates(
    seed: int, n_originals: int = 12, crowd: int = 0
) -> dict[int, str | None]:
    """Build a corpus with random ids, exact and chained near duplicates, and shared passages."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS) * 2
    footer = make_random_text(rng, 15)
    for _ in range(n_originals):
        text = make_random_text(
            rng, rng.choice([4, 30, 80, 200]), rng.choice([6, 5000])
        )
        for _ in range(rng.randint(1, 6)):
            texts += [text] * rng.randint(1, 2)
            text = apply_random_edits(rng, text, rng.randint(1, 2)) or "x"
        texts.append(f"{make_random_text(rng, 20)} {footer} {make_random_text(rng, 3)}")
    base_text = make_random_text(rng, 120)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(crowd)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def make_documents_df(spark, rows):
    """Create a DataFrame from a dictionary of texts by id, or from (id, text) pairs."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    columns = [[pair[0] for pair in pairs], [pair[1] for pair in pairs]]
    return spark.createDataFrame(pa.table(columns, schema=DOCUMENT_SCHEMA))


def reference_similarity_clusters(
    texts: dict, shingle_size: int, threshold: str
) -> list[tuple]:
    shingles, min_jaccard = {}, Fraction(threshold)
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    component, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            n_shared
            and Fraction(n_shared, len(shingles[a]) + len(shingles[b]) - n_shared)
            >= min_jaccard
        ):
            degrees.update([a, b])
            low, high = sorted([component[a], component[b]])
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return sorted(
        (key, len(shingles[key]), component[key], degrees[key]) for key in texts
    )


def reference_repeated_substrings(texts: dict, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", mask)
        ]
        rows.append(
            (doc_id, len(data), spans, bytes(b for b, x in zip(data, mask) if not x))
        )
    return rows


def reference_benchmark_overlaps(
    texts: dict, items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    inverted_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            inverted_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    lengths = {len(ngram) for ngram in inverted_index}
    rows = []
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := inverted_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return rows


def reference_text_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )
