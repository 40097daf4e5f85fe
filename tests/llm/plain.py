"""Brute-force Python reference implementations of the operators. Texts are keyed by `doc_id`."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_repeated_positions(
    sequences: dict[int, list], window_size: int
) -> dict[int, set[int]]:
    """Return the positions in each sequence that are covered by a previously seen window."""
    seen, repeated_positions = set(), {}
    for key, items in sorted(sequences.items()):
        repeated_positions[key] = set()
        for start in range(len(items) - window_size + 1):
            window = tuple(items[start : start + window_size])
            if window in seen:
                repeated_positions[key].update(range(start, start + window_size))
            seen.add(window)
    return repeated_positions


def deduplicate_words(texts: dict, window_size: int) -> dict[int, list[str]]:
    words = {doc_id: split_on_whitespace(text) for doc_id, text in texts.items()}
    repeated_positions = find_repeated_positions(words, window_size)
    return {
        doc_id: [
            w
            for i, w in enumerate(words[doc_id])
            if i not in repeated_positions[doc_id]
        ]
        for doc_id in words
    }


def longest_repeat_lengths(texts: dict, window_size: int) -> dict[int, int]:
    words = {doc_id: split_on_whitespace(text) for doc_id, text in texts.items()}
    max_lengths = dict.fromkeys(texts, 0)
    while True:
        windows = [
            (doc_id, tuple(doc_words[start : start + window_size]))
            for doc_id, doc_words in words.items()
            for start in range(len(doc_words) - window_size + 1)
        ]
        counts = Counter(content for _, content in windows)
        ids_with_repeats = {
            doc_id for doc_id, content in windows if counts[content] > 1
        }
        if not ids_with_repeats:
            return max_lengths
        max_lengths |= dict.fromkeys(ids_with_repeats, window_size)
        window_size *= 2


def deduplicate_lines(
    texts: dict, min_lines: int, min_words: int = 50
) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        window_size = min(min_lines, len(nonblank_lines))
        for size in range(1, window_size + 1):
            for start in range(len(nonblank_lines) - size + 1):
                line_indices, content = zip(*nonblank_lines[start : start + size])
                if (
                    size == window_size
                    or len(split_on_whitespace(" ".join(content))) >= min_words
                ):
                    if content in seen:
                        duplicate_indices.update(
                            range(line_indices[0], line_indices[-1] + 1)
                        )
                    seen.add(content)
        deduplicated[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return deduplicated


def find_similar_pairs(
    texts: dict, threshold: float = 0.8, n: int = 5
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair at or above `threshold`, lower ID first."""
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        if words := split_on_whitespace((text or "").lower()):
            shingles[doc_id] = {
                tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
            }
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def top_inner_products(
    queries: dict, vectors: dict, k: int, exclude_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not exclude_own
        )
        rows += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(scored[:k], 1)
        ]
    return rows


def ranked_ngrams(texts: list[str], profile_size: int) -> list[str]:
    counts = Counter()
    for text in filter(lambda text: any(map(str.isalpha, text)), texts):
        letters = (
            c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
        )
        for word in "".join(letters).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]


def predict_language(
    text: str, profiles: dict, top_k: int, penalty: int
) -> tuple[str, float]:
    doc_ngrams = ranked_ngrams([text or ""], top_k)
    if not doc_ngrams:
        return "und", 0.0
    distances = defaultdict(int)
    for language, ngrams in profiles.items():
        for rank, ngram in enumerate(doc_ngrams):
            distances[language] += (
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else penalty
            )
    best_language = min(sorted(distances), key=distances.get)
    return best_language, 1 - distances[best_language] / (penalty * len(doc_ngrams))
