"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (one to three characters within a word and its
boundaries) in order of frequency. Each text is assigned the language with the lowest *out-of-place*
distance: the sum of the n-gram rank differences, with the maximum penalty for missing n-grams.
Frequency ties are broken by code point, and distance ties by language name.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_ragged_bytes,
    group_start_mask,
    chunks,
    pieces,
    lookup_indices,
)
from tillbook.llm.corpus import select_texts

UNDETERMINED = "und"
# Profiles are sent to every task, so cap the number of languages.
MAX_LANGUAGES = 1000

# At most 2048 texts per chunk, so that a text index and three characters fit in one 64-bit key.
_COUNT_CHUNK_BYTES = 1 << 18
# An n-gram is encoded as three digits, right-padded with 0. The digit 1 marks a word boundary.
_BOUNDARY_MARKER = 1
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """`ngrams[k]` holds up to `size` n-grams of `languages[k]`, ordered by rank."""

    languages: tuple[str, ...]
    ngrams: tuple[np.ndarray, ...]
    size: int


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a ranked n-gram profile for each `lang` from the full text of its documents.

    Documents with a null `lang` or no letters are ignored.
    """
    labelled_df = select_texts(docs, F.col("lang").cast("string")).dropna(subset="lang")
    counts_df = labelled_df.select("text", "lang").mapInArrow(
        _count_language_ngrams, "lang string, ngram long, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    profiles = (
        counts_df.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    ngrams = tuple(np.array(ranked_ngrams, np.int64) for _, ranked_ngrams in profiles)
    return LanguageProfiles(tuple(language for language, _ in profiles), ngrams, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, top: int = 300
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each document, based on its `top` n-grams.

    The score ranges from 0 (no n-grams in common with the profile) to 1 (identical ranks).
    Null texts and texts without letters are UNDETERMINED with a score of 0, as is every text
    if `profiles` contains no languages.

    Rows without a `doc_id` and extra columns are ignored. Rows that share a `doc_id` are treated
    as one document. Empty input returns no rows.
    """
    predict = partial(_predict_languages, profiles, top)
    return select_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group. Return group IDs, n-grams and counts, sorted by group and n-gram."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    code_points = np.frombuffer(
        str(to_ragged_bytes(padded)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()

    # Encode digits using only the alphabet of these texts, which usually allows 32-bit keys.
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points.tolist()]
    )
    alphabet = np.append(
        [0, _BOUNDARY_MARKER], unique_points[(categories == "L") | (categories == "M")]
    )
    base = len(alphabet)
    key_type = np.uint32 if (int(group_ids.max()) + 1) * base**3 < 2**32 else np.int64
    digit_lookup = np.full(unique_points[-1] + 1, _BOUNDARY_MARKER, key_type)
    digit_lookup[alphabet[2:]] = np.arange(2, base)
    digits = digit_lookup.take(code_points)
    if "M" in categories:
        # Combining marks count as word characters, but only in texts that contain a letter.
        is_letter = np.isin(code_points, unique_points[categories == "L"])
        has_letter = np.logical_or.reduceat(is_letter, np.cumsum(lengths) - lengths)
        digits[~np.repeat(has_letter, lengths)] = _BOUNDARY_MARKER

    in_word = digits != _BOUNDARY_MARKER
    unigrams = (
        np.repeat(group_ids.astype(key_type) * base**3, lengths) + digits * base**2
    )
    bigrams = unigrams[:-1] + digits[1:] * base
    trigrams = bigrams[:-1] + digits[2:]
    keys = np.concatenate(
        [
            unigrams[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
    keys.sort()
    key_starts = np.flatnonzero(group_start_mask(keys))
    quotient = keys[key_starts]
    ngrams = np.zeros(len(key_starts), np.int64)
    for position in range(3):
        quotient, digit = divmod(quotient, base)
        ngrams |= alphabet[digit] << position * _CODE_POINT_BITS
    return quotient.astype(np.int64), ngrams, np.diff(key_starts, append=len(keys))


def _count_language_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language, pre-aggregated within each batch."""
    for batch in chunks(batches, limit=64 * _COUNT_CHUNK_BYTES):
        partial_counts = []
        for row_slice in pieces(batch["text"], _COUNT_CHUNK_BYTES):
            languages = batch["lang"][row_slice].dictionary_encode()
            group_ids, ngrams, counts = _count_ngrams(
                batch["text"][row_slice], languages.indices.to_numpy()
            )
            lang = languages.dictionary.take(group_ids)
            partial_counts.append(
                pa.table({"lang": lang, "ngram": ngrams, "n": counts})
            )
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "ngram"], use_threads=False
        )
        totals = grouped.aggregate([("n", "sum")]).rename_columns(
            ["lang", "ngram", "n"]
        )
        yield from totals.to_batches()


def _predict_languages(
    profiles: LanguageProfiles, top: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lang_names = pa.array([UNDETERMINED, *profiles.languages])
    penalty = max(profiles.size, top)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.ngrams]))
    profile_vocab_ids = [
        np.searchsorted(vocabulary, profile) for profile in profiles.ngrams
    ]
    # Holds the ranks of one language at a time. The last entry is for out-of-vocabulary n-grams.
    rank_lookup = np.full(len(vocabulary) + 1, 2 * penalty, np.int32)

    for chunk in chunks(batches, limit=_COUNT_CHUNK_BYTES):
        text_ids, ngrams, counts = _count_ngrams(chunk["text"], np.arange(len(chunk)))
        order = np.argsort((text_ids << 32) - counts, kind="stable")
        ranks = (
            np.arange(len(text_ids))
            - np.searchsorted(text_ids, np.arange(len(chunk)))[text_ids]
        )
        is_top = ranks < top
        text_ids = text_ids[is_top]
        ranks = ranks[is_top]
        vocab_ids = lookup_indices(ngrams[order[is_top]], vocabulary)
        max_distance = penalty * np.bincount(text_ids, minlength=len(chunk))

        best_distance = max_distance + 1.0
        best_lang = np.zeros(len(chunk), np.int64)
        for lang_id, ranked_ids in enumerate(profile_vocab_ids, 1):
            rank_lookup[ranked_ids] = np.arange(len(ranked_ids))
            out_of_place = np.minimum(np.abs(rank_lookup[vocab_ids] - ranks), penalty)
            rank_lookup[ranked_ids] = 2 * penalty
            distance = np.bincount(text_ids, out_of_place, len(chunk))
            is_closer = (distance < best_distance) & (max_distance > 0)
            best_distance[is_closer], best_lang[is_closer] = (
                distance[is_closer],
                lang_id,
            )
        score = np.where(
            best_lang > 0, 1 - best_distance / np.maximum(max_distance, 1), 0.0
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": lang_names.take(best_lang),
                "score": score,
            }
        )
