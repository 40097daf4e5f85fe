"""Detect test set contamination in a training corpus with BM25 retrieval and n-gram verification.

Each document passage is a query against an inverted index of the test items. Questions and answers
are indexed separately because either can leak without the other. BM25 scores are normalised by
each entry's self-score, so one threshold applies to all entries. Block-max WAND (see `wand`)
retrieves every entry that meets the threshold. Each candidate is then verified by measuring the
word n-gram overlap of its question and its answer with the document.

Long questions and answers are indexed in segments. Passages are twice the segment length and
overlap by half, so any quoted segment falls entirely within one passage, which scores 1. The corpus
is never shuffled. The index is sent to the tasks in bounded-size shards, with one scan per shard.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    chunks,
    distinct,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    lookup_indices,
)
from tillbook.llm.corpus import (
    deduplicate_documents,
    sanitize_text,
    settle,
    select_texts,
)
from tillbook.llm.wand import BlockMaxIndex
from tillbook.llm.words import NON_SPACE_WORD_PATTERN, ngram_hashes, tokenize
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_running_totals
from tillbook.sources.inline import inline_values
from tillbook.sources.scratch import retain, scratch_scope

SEGMENT_WORDS = 64
# Maximum number of test item words per shard. A shard's last item may run past this limit.
SHARD_WORDS = 2_000_000
# BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Summation order is non-deterministic, so scores are rounded to this many digits.
_SCORE_DIGITS = 9
_METRIC_COLUMNS = ["passage_start", "score", "question_overlap", "answer_overlap"]
_LEAK_SCHEMA = (
    "doc_id long, item long, passage_start long, "
    "score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document leaks an item, ignoring case and punctuation.

    A passage must score at least `min_score` against the question or the answer. Each part's
    overlap is the fraction of its words covered by n-grams that also occur in the document, where
    n is `run_words` (or the part's length, if shorter). The parts that meet `min_overlap` must
    total at least `min_words` words, since shorter matches can occur by chance. A part shorter
    than `min_words` is therefore scored together with the other part.
    """

    min_score: float = 0.5
    min_overlap: float = 0.7
    run_words: int = 4
    min_words: int = 8


def build_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark `text` into a question (first two thirds) and an answer (last third)."""
    words = F.regexp_extract_all(
        sanitize_text("text"), F.lit(NON_SPACE_WORD_PATTERN), 0
    )
    return (
        benchmark.select("item_id", words.alias("words"))
        .selectExpr("*", "int(size(words) - size(words) div 3) AS asked")
        .selectExpr(
            "item_id",
            "array_join(slice(words, 1, asked), ' ') AS question",
            "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
        )
    )


@scratch_scope()
def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and leaked test item (`item_id`, `question`, `answer`).

    The output has `doc_id`, `item_id`, the best passage's word offset (`passage_start`) and
    `score`, `question_overlap` and `answer_overlap`. A null question or answer is treated as empty
    and has an overlap of 0. Items are deduplicated, and items with a null id are still matched.
    Null or empty texts never match, and score ties go to the earliest passage.

    Rows with a null `doc_id` and extra columns are ignored. Rows that share a `doc_id` are treated
    as one document. Empty input returns no rows.
    """
    if not 0 < rule.min_score <= 1:
        raise ValueError(
            f"min_score must lie above 0 and at most at 1, not at {rule.min_score}."
        )
    texts, items = select_texts(docs), _number_and_shard_items(items)
    shard_results = [inline_values(docs.sparkSession, [], _LEAK_SCHEMA)]
    shard_ids = sorted(
        shard_id for (shard_id,) in items.select("shard").distinct().collect()
    )
    postings = _build_postings(items, rule.min_words) if shard_ids else None
    for shard_id in shard_ids:
        in_shard = F.col("shard") == shard_id
        shard = _load_shard(
            items.filter(in_shard), postings.filter(in_shard), rule.min_score
        )
        shard_results.append(
            settle(texts.mapInArrow(partial(_scan, shard, rule), _LEAK_SCHEMA))
        )
    leaks = lookup_join(
        union_all(shard_results), items.select("item", "item_id"), "item"
    )
    return retain(settle(leaks.select("doc_id", "item_id", *_METRIC_COLUMNS)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that leak any test item, preserving all columns."""
    docs = deduplicate_documents(docs)
    contaminated = find_leaks(docs, items, rule).select("doc_id")
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _number_and_shard_items(items: DataFrame) -> DataFrame:
    """Deduplicate and tokenize the items, then assign each a unique `item` key and a `shard`.

    The output also has `item_id`, the hashed `words` and the question's word count (`asked`).
    """
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select("item_id", *text_columns).distinct()
    schema = f"item_id {items.dtypes[0][1]}, question array<long>, answer array<long>"
    hashed = items.mapInArrow(_hash_words, schema).selectExpr(
        "item_id",
        "monotonically_increasing_id() AS item",
        "concat(question, answer) AS words",
        "size(question) AS asked",
    )
    hashed = settle(hashed.filter("size(words) > 0"))
    with_offsets = with_running_totals(hashed, [], ["item"], {"stop": "size(words)"})
    return settle(
        with_offsets.selectExpr("*", f"(stop - size(words)) div {SHARD_WORDS} AS shard")
    )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "question"):
        columns = {"item_id": chunk["item_id"]}
        for name in ("question", "answer"):
            words = tokenize(chunk[name])
            columns[name] = to_list_array(words.hashes().view(np.int64), words.offsets)
        yield pa.record_batch(columns)


def _build_postings(items: DataFrame, min_words: int) -> DataFrame:
    """Compute the BM25 `impact` per `item`, `piece` and `term`, using statistics from all shards.

    A `piece` is a segment of the question or the answer. A part shorter than `min_words` is
    replaced by the whole item; otherwise an answer such as "yes" would match every passage that
    contains it.

    `theme` is the segment's term with the highest document frequency. Segments that share it,
    typically those in the same language, get adjacent entry ids so that queries can skip
    unrelated blocks.
    """
    split_expr = "array(slice(words, 1, asked), slice(words, asked + 1, size(words)))"
    non_empty_expr = f"filter({split_expr}, part -> size(part) > 0)"
    parts_expr = f"transform({non_empty_expr}, part -> IF(size(part) < {min_words}, words, part))"
    step_expr = f"int(ceil(size(part) / ceil(size(part) / {SEGMENT_WORDS})))"
    slices_expr = f"transform(sequence(1, size(part), {step_expr}), first -> slice(part, first, {step_expr}))"
    segments_expr = (
        f"flatten(transform(array_distinct({parts_expr}), part -> {slices_expr}))"
    )
    segments = items.selectExpr(
        "shard", "item", f"posexplode({segments_expr}) AS (piece, words)"
    )
    num_segments, mean_length = segments.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()
    term_counts = settle(
        segments.selectExpr(
            "shard", "item", "piece", "size(words) length", "explode(words) term"
        )
        .groupBy("shard", "item", "piece", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    term_freq, doc_freq = F.col("tf"), F.col("df")
    idf = F.log1p((num_segments - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    segment_window = Window.partitionBy("item", "piece")
    postings = lookup_join(
        term_counts, term_counts.groupBy("term").agg(F.count("*").alias("df")), "term"
    ).select(
        "shard",
        "item",
        "piece",
        "term",
        (weight / F.sum(weight).over(segment_window)).alias("impact"),
        F.max(F.struct("df", "term")).over(segment_window)["term"].alias("theme"),
    )
    return settle(postings)


class _Shard(NamedTuple):
    """An index shard, with a mapping from entries to `items` rows and the items' word hashes."""

    index: BlockMaxIndex
    rows: np.ndarray
    items: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    asked: np.ndarray


def _load_shard(items: DataFrame, postings: DataFrame, min_score: float) -> _Shard:
    items = items.select("item", "words", "asked").toArrow().sort_by("item")
    postings = postings.drop("shard").toArrow()
    segment_keys = np.column_stack(
        [postings[name] for name in ("theme", "item", "piece")]
    )
    segment_keys, entry_ids = np.unique(segment_keys, axis=0, return_inverse=True)
    terms = postings["term"].to_numpy()
    impacts = postings["impact"].to_numpy()
    return _Shard(
        BlockMaxIndex(terms, entry_ids, impacts, min_score * (1 - 10**-_SCORE_DIGITS)),
        np.searchsorted(items["item"].to_numpy(), segment_keys[:, 1]),
        items["item"].to_numpy(),
        pc.list_flatten(items["words"]).to_numpy().view(np.uint64),
        sizes_to_offsets(pc.list_value_length(items["words"]).to_numpy()),
        items["asked"].to_numpy(),
    )


def _scan(
    shard: _Shard, rule: ContaminationRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize(chunk["text"])
        hashes, doc_ids, leaks = words.hashes(), chunk["doc_id"].to_numpy(), []
        for doc_row, hits in _retrieve_passages(shard, hashes, words.offsets).items():
            doc_hashes = hashes[words.offsets[doc_row] : words.offsets[doc_row + 1]]
            leaks += [
                (doc_ids[doc_row], *leak)
                for leak in _verify_hits(shard, rule, doc_hashes, hits)
            ]
        if leaks:
            columns = [np.array(column) for column in zip(*leaks)]
            yield pa.record_batch(columns, ["doc_id", "item", *_METRIC_COLUMNS])


def _retrieve_passages(
    shard: _Shard, hashes: np.ndarray, offsets: np.ndarray
) -> dict[int, dict]:
    """Return the best passage's score and word offset, keyed by document row and item row.

    Ties go to the earliest passage.
    """
    term_ids = lookup_indices(hashes.view(np.int64), shard.index.vocabulary)
    matched_positions = np.flatnonzero(term_ids >= 0)
    term_ids = term_ids[matched_positions]
    doc_rows = parent_indices(offsets)[matched_positions]
    # Passage p covers spans p and p + 1, each SEGMENT_WORDS words long.
    passage_counts = np.maximum(-(-np.diff(offsets) // SEGMENT_WORDS) - 1, 1)
    passage_offsets = sizes_to_offsets(passage_counts)
    spans = (matched_positions - offsets[doc_rows]) // SEGMENT_WORDS
    passages = passage_offsets[doc_rows] + np.clip(
        [spans - 1, spans], 0, passage_counts[doc_rows] - 1
    )
    passage_terms = distinct((passages << 32 | term_ids).ravel())

    best_hits = defaultdict(dict)
    passage_to_doc = parent_indices(passage_offsets)
    for batch in shard.index.search(passage_terms >> 32, passage_terms & 0xFFFFFFFF):
        for passage, entry_id, score in zip(*(column.tolist() for column in batch)):
            doc_row = passage_to_doc[passage]
            item_row = shard.rows[entry_id]
            new_hit = (
                round(score, _SCORE_DIGITS),
                (passage - passage_offsets[doc_row]) * SEGMENT_WORDS,
            )
            hits = [best_hits[doc_row].get(item_row, new_hit), new_hit]
            best_hits[doc_row][item_row] = max(hits, key=lambda hit: (hit[0], -hit[1]))
    return best_hits


def _verify_hits(
    shard: _Shard, rule: ContaminationRule, text: np.ndarray, hits: dict
) -> Iterator[tuple]:
    """Yield the `item` and metrics of each hit that passes the n-gram overlap check."""
    get_sorted_ngrams = cache(lambda n: np.sort(_hash_ngrams(text, n)))
    for item_row, (score, passage_start) in hits.items():
        item_words = shard.words[shard.offsets[item_row] : shard.offsets[item_row + 1]]
        parts = np.split(item_words, [shard.asked[item_row]])
        overlaps = [
            _ngram_overlap(part, get_sorted_ngrams, min(rule.run_words, len(part)))
            for part in parts
        ]
        leaked_parts = [
            part
            for part, overlap in zip(parts, overlaps)
            if overlap >= rule.min_overlap
        ]
        if leaked_parts and sum(map(len, leaked_parts)) >= rule.min_words:
            yield shard.items[item_row], passage_start, score, *overlaps


def _ngram_overlap(
    part: np.ndarray, get_sorted_ngrams: Callable[[int], np.ndarray], n: int
) -> float:
    """Return the fraction of words in `part` covered by n-grams that also occur in the document."""
    if not len(part):
        return 0.0
    start, stop = (
        get_sorted_ngrams(n).searchsorted(_hash_ngrams(part, n), side)
        for side in ("left", "right")
    )
    return np.count_nonzero(np.convolve(start < stop, np.ones(n, bool))) / len(part)


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    return ngram_hashes(words, np.array([0, len(words)]), n)[0]
