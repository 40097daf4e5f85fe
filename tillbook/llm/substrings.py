"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window of words can repeat only if both of its halves do, so only the shortest windows are
compared across the whole corpus. Each level labels its repeated windows, and the next level
compares only pairs of those labels, until no candidates remain.

The state between levels is a table of *runs*: consecutive repeated windows in a document, with
their labels in `names`. Each level takes two shuffles. A task splits its input into blocks and
emits one *occurrence* per distinct window in a block to that window's hash bucket. This limits
skew: even a passage shared by a third of the corpus adds only one record per block to its bucket.
Each bucket returns *replies* for its repeated windows, which are grouped with the block's
metadata (the `is_note` row) to recover window positions. Occurrences and replies are shuffled as
packed records, one row per block and bucket.

Copies of a text or passage produce identical runs at the first level. Their length already gives
the extent of the repeat, so only the first is processed further. This avoids shuffling long
duplicates at every level.
"""

import io
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    group_start_mask,
    chunks,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillbook.llm.corpus import with_deterministic_order, settle, select_texts
from tillbook.llm.words import ngram_hashes, split_words
from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.scratch import materialize, release, retain, scratch_scope

BLOCK_BYTES = 4 << 20
WINDOWS_PER_BUCKET = 1 << 20
# Estimate used to size the first level, whose windows haven't been counted yet.
BYTES_PER_WORD = 6

# An occurrence stores 48 bits of a window's hash; its bucket implies additional bits. `place` is
# twice the window's index in its block, plus one if the window repeats within that block.
_OCCURRENCE_DTYPE = np.dtype([("high", "<u4"), ("low", "<u2"), ("place", "<u4")])
# The level that decides removals compares both labels in full and identifies the first occurrence.
_FULL_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("left", "<u8"),
        ("place", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
    ]
)
# In a reply, the lowest bit of `place` is set if another block contains an earlier occurrence.
_REPLY_DTYPE = np.dtype([("place", "<u4"), ("name", "<u4")])

_PACKET_SCHEMA = "block long, bucket int, is_note boolean, payload binary"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_RUN_SCHEMA = (
    f"doc_id long, start int, windows int, names binary, removed {_SPANS_SCHEMA}"
)


class _Level(NamedTuple):
    """Windows of `length` words, built from text or two labeled windows `shift` words apart."""

    length: int
    shift: int | None
    deciding: bool


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, measure: bool = True
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then start position, and the first is kept. Windows are
    matched against the original input. Words are split on ASCII whitespace and compared by hash
    without normalization. Nothing is removed from null or empty texts, or from texts shorter
    than the window. Returns one row per document:

    - `doc_id`, `n_words` and `n_removed`;
    - `removed`: the removed word ranges, from `start` (inclusive) to `stop` (exclusive);
    - `text`: the text without those words and their trailing whitespace;
    - `longest_repeat`: the largest length among `window` times 1, 2, 4, ... at which a window of
      the document occurs twice in the corpus, or 0. If `measure` is false, doubling stops at
      `window`, which removes the same words in three levels.

    Rows with a null `doc_id` and extra columns are ignored. Rows sharing a `doc_id` count as one
    document. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    texts = with_deterministic_order(select_texts(docs))
    annotated = texts.join(
        _find_repeats(texts, window, measure), "doc_id", "left"
    ).select(
        "doc_id",
        "text",
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce("longest_repeat", F.lit(0)).alias("longest_repeat"),
    )
    count_fields = "n_words long, n_removed long, longest_repeat int"
    return annotated.mapInArrow(
        _remove_spans,
        f"doc_id long, {count_fields}, removed {_SPANS_SCHEMA}, text string",
    )


@scratch_scope()
def _find_repeats(texts: DataFrame, window: int, measure: bool) -> DataFrame:
    """Return `doc_id`, `removed` and `longest_repeat` for documents with a repeated window."""
    levels = _levels(window, measure)
    runs = _find_initial_runs(texts, next(levels), window)
    repeat_dfs = [materialize(_repeats_from_duplicate_runs(runs, window, measure))]
    for level in levels:
        candidates = runs.filter(F.col("windows") > level.shift)
        candidates = candidates.select("doc_id", "start", "windows", "names")
        count = candidates.agg(F.sum(F.col("windows") - level.shift)).first()[0]
        if not count:
            break
        previous_runs = runs
        runs = settle(_repeated_runs(candidates, level, count))
        release(previous_runs)
        if level.deciding or level.length > window:
            repeats = runs.select(
                "doc_id", "removed", F.lit(level.length).alias("length")
            )
            repeat_dfs.append(materialize(repeats))
    summary = (
        union_all(repeat_dfs)
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_list("removed")).alias("removed"),
            F.max("length").alias("longest_repeat"),
        )
    )
    return retain(settle(summary))


def _levels(window: int, keep_doubling: bool) -> Iterator[_Level]:
    """Yield levels for 1/4, 1/2 and all of `window`, then optionally keep doubling.

    The two halves of an odd-length window overlap.
    """
    quarter = math.ceil(window / 4)
    half = math.ceil(window / 2)
    yield _Level(quarter, None, False)
    yield _Level(half, half - quarter, False)
    yield _Level(window, window - half, True)
    while keep_doubling:
        yield _Level(2 * window, window, False)
        window *= 2


@scratch_scope()
def _find_initial_runs(texts: DataFrame, level: _Level, window: int) -> DataFrame:
    """Return first-level runs spanning at least `window` words, with duplicates flagged.

    `later` is null for a unique run and false for the first of a set of identical runs. Subsequent
    duplicates have their windows cleared, since anything matching them also matches the first.
    """
    count = texts.agg(F.sum(F.octet_length("text")) / BYTES_PER_WORD).first()[0]
    runs = _repeated_runs(texts, level, count or 0).selectExpr(
        "doc_id", "start", "windows", "names", f"windows + {level.length - 1} AS words"
    )
    runs = runs.filter(F.col("words") >= window).withColumn(
        "digest", F.unhex(F.sha2("names", 256))
    )
    runs = settle(runs)
    first_occurrences = (
        runs.groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    flagged_runs = lookup_join(runs, first_occurrences, "digest", "left").selectExpr(
        "doc_id",
        "start",
        "words",
        "struct(doc_id, start) > first AS later",
        "IF(later, 0, windows) AS windows",
        "IF(later, NULL, names) AS names",
    )
    return retain(settle(flagged_runs))


def _repeats_from_duplicate_runs(
    runs: DataFrame, window: int, measure: bool
) -> DataFrame:
    """Derive repeat lengths and removed spans for identical runs without further doubling.

    Each such run is repeated in full, and every occurrence after the first is removed entirely.
    """
    # Count binary digits to compute log2 without rounding errors.
    doublings = f"length(bin(words DIV {window})) - 1" if measure else "0"
    return runs.filter("later IS NOT NULL").selectExpr(
        "doc_id",
        "IF(later, array(struct(start, start + words AS stop)), array()) AS removed",
        f"shiftleft({window}, {doublings}) AS length",
    )


def _repeated_runs(candidates: DataFrame, level: _Level, count: float) -> DataFrame:
    buckets = max(math.ceil(count / WINDOWS_PER_BUCKET), 1)
    occurrences = candidates.mapInArrow(
        partial(_emit_occurrences, level, buckets), _PACKET_SCHEMA
    )
    replies = occurrences.groupBy("bucket").applyInArrow(
        lambda rows: _label_repeated_windows(level, rows), _PACKET_SCHEMA
    )
    return replies.groupBy("block").applyInArrow(
        lambda rows: _assemble_runs(level, rows), _RUN_SCHEMA
    )


class _Block(NamedTuple):
    """Runs of candidate windows in corpus order, with each window's hash and left-half label."""

    doc_ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    lefts: np.ndarray


def _iter_blocks(level: _Level, batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    if level.shift is None:
        for chunk in chunks(batches, "text", BLOCK_BYTES):
            words = split_words(chunk["text"])
            hashes, offsets = ngram_hashes(words.hashes(), words.offsets, level.length)
            starts = np.zeros(len(chunk), np.int32)
            yield _Block(chunk["doc_id"].to_numpy(), starts, offsets, hashes, hashes)
        return
    for chunk in chunks(batches, "names", BLOCK_BYTES):
        chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        labels = to_ragged_bytes(chunk["names"])[0].view(np.uint64)
        window_counts = chunk["windows"].to_numpy()
        sizes = window_counts - level.shift
        left_indices = concat_ranges(sizes_to_offsets(window_counts)[:-1], sizes)
        left_labels = labels[left_indices]
        # For a fixed left label, distinct right labels never collide.
        hashes = mix64(mix64(left_labels) + labels[left_indices + level.shift])
        doc_ids = chunk["doc_id"].to_numpy()
        starts = chunk["start"].to_numpy()
        yield _Block(doc_ids, starts, sizes_to_offsets(sizes), hashes, left_labels)


def _emit_occurrences(
    level: _Level, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's metadata, then its windows' first occurrences grouped by bucket."""
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(_iter_blocks(level, batches)):
        order, group_offsets = _group_equal_windows(block.hashes, block.lefts)
        first_indices = np.minimum.reduceat(order, group_offsets[:-1])
        originals = np.repeat(first_indices, np.diff(group_offsets))
        is_duplicate = order != originals
        metadata = io.BytesIO()
        np.savez(
            metadata,
            doc_ids=block.doc_ids,
            starts=block.starts,
            offsets=block.offsets,
            copies=order[is_duplicate].astype(np.int32),
            originals=originals[is_duplicate].astype(np.int32),
        )
        block_id = partition_id << 32 | block_index
        yield _build_packets(
            [block_id],
            [(partition_id + block_index) % buckets],
            [metadata.getvalue()],
            is_note=True,
        )

        hashes = block.hashes[first_indices]
        occurrences = np.empty(
            len(first_indices),
            _FULL_OCCURRENCE_DTYPE if level.deciding else _OCCURRENCE_DTYPE,
        )
        occurrences["place"] = 2 * first_indices + (np.diff(group_offsets) > 1)
        if level.deciding:
            run_indices = parent_indices(block.offsets)[first_indices]
            occurrences["hash"], occurrences["left"] = (
                hashes,
                block.lefts[first_indices],
            )
            occurrences["doc_id"] = block.doc_ids[run_indices]
            occurrences["start"] = (
                block.starts[run_indices] + first_indices - block.offsets[run_indices]
            )
        else:
            occurrences["high"], occurrences["low"] = hashes >> 16, hashes
        # Hashes are sorted and bucketed by their high bits, so each bucket is a contiguous slice.
        bucket_ids = (hashes >> 32) * np.uint64(buckets) >> 32
        bucket_starts = np.flatnonzero(group_start_mask(bucket_ids))
        payloads = to_binary_array(
            occurrences, np.append(bucket_starts, len(occurrences))
        )
        yield _build_packets(
            np.full(len(bucket_starts), block_id), bucket_ids[bucket_starts], payloads
        )


def _label_repeated_windows(level: _Level, packets: pa.Table) -> pa.Table:
    """Label the repeated windows in one bucket. Metadata packets pass through unchanged."""
    metadata_packets, packets = _split_packets(packets)
    dtype = _FULL_OCCURRENCE_DTYPE if level.deciding else _OCCURRENCE_DTYPE
    payloads, offsets = to_ragged_bytes(packets["payload"])
    occurrences = payloads.view(dtype)
    if level.deciding:
        order, group_offsets = _group_equal_windows(
            occurrences["hash"].copy(), occurrences["left"]
        )
    else:
        hashes = occurrences["high"].astype(np.uint64) << 16 | occurrences["low"]
        order, group_offsets = _group_equal_windows(hashes, hashes)
    group_sizes = np.diff(group_offsets)
    is_repeated = (group_sizes > 1) | (
        occurrences["place"][order[group_offsets[:-1]]] & 1 == 1
    )
    members = order[np.repeat(is_repeated, group_sizes)]
    group_offsets = sizes_to_offsets(group_sizes[is_repeated])

    labels = parent_indices(group_offsets)
    is_duplicate = np.zeros(len(members), bool)
    for column in ("doc_id", "start") if level.deciding else ():
        values = occurrences[column][members]
        masked_values = np.where(is_duplicate, np.iinfo(values.dtype).max, values)
        is_duplicate |= (
            values > np.minimum.reduceat(masked_values, group_offsets[:-1])[labels]
        )
    replies = np.empty(len(members), _REPLY_DTYPE)
    replies["place"], replies["name"] = (
        occurrences["place"][members] >> 1 << 1 | is_duplicate,
        labels,
    )

    input_order = np.argsort(members)
    packet_indices = np.searchsorted(
        offsets[1:] // dtype.itemsize, members[input_order], "right"
    )
    packet_starts = np.flatnonzero(group_start_mask(packet_indices))
    packet_keys = packets.select(["block", "bucket"]).take(
        packet_indices[packet_starts]
    )
    reply_payloads = to_binary_array(
        replies[input_order], np.append(packet_starts, len(replies))
    )
    reply_packets = _build_packets(
        packet_keys["block"].to_numpy(),
        packet_keys["bucket"].to_numpy(),
        reply_payloads,
    )
    return pa.concat_tables(
        [metadata_packets.cast(reply_packets.schema), pa.table(reply_packets)]
    )


def _assemble_runs(level: _Level, packets: pa.Table) -> pa.Table:
    """Build a block's runs of repeated windows from its metadata and the buckets' replies."""
    metadata_packets, packets = _split_packets(packets)
    metadata = dict(np.load(io.BytesIO(metadata_packets["payload"][0].as_py())))
    payloads, offsets = to_ragged_bytes(packets["payload"])
    replies = payloads.view(_REPLY_DTYPE)
    bucket_ids = (
        packets["bucket"]
        .to_numpy()
        .astype(np.uint64)[parent_indices(offsets // _REPLY_DTYPE.itemsize)]
    )

    # A label combines the 1-based bucket id with an index in that bucket. Unique windows keep 0.
    labels = np.zeros(metadata["offsets"][-1], np.uint64)
    is_duplicate = np.zeros(metadata["offsets"][-1], bool)
    labels[replies["place"] >> 1] = (bucket_ids + 1) << 32 | replies["name"]
    is_duplicate[replies["place"] >> 1] = replies["place"] & 1
    labels[metadata["copies"]], is_duplicate[metadata["copies"]] = (
        labels[metadata["originals"]],
        level.deciding,
    )

    positions = np.flatnonzero(labels)
    parent_runs = parent_indices(metadata["offsets"])[positions]
    starts = (
        metadata["starts"][parent_runs] + positions - metadata["offsets"][parent_runs]
    ).astype(np.int32)
    run_starts = np.flatnonzero(
        group_start_mask(parent_runs, positions - np.arange(len(positions)))
    )
    offsets = np.append(run_starts, len(positions))
    remove_mask = is_duplicate[positions]
    removed = _merge_spans(
        parent_indices(offsets)[remove_mask],
        starts[remove_mask],
        starts[remove_mask] + level.length,
        len(run_starts),
    )
    return pa.table(
        {
            "doc_id": metadata["doc_ids"][parent_runs[run_starts]],
            "start": starts[run_starts],
            "windows": np.diff(offsets).astype(np.int32),
            "names": to_binary_array(labels[positions], offsets),
            "removed": removed,
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the word spans listed in `removed` from each text."""
    for chunk in chunks(batches):
        words = split_words(chunk["text"])
        text_offsets = to_ragged_bytes(chunk["text"])[1]
        doc_indices, starts, stops = _flatten_spans(chunk["removed"])
        order = np.lexsort((starts, doc_indices))
        removed = _merge_spans(
            doc_indices[order], starts[order], stops[order], len(chunk)
        )
        doc_indices, starts, stops = _flatten_spans(removed)

        word_starts = np.append(words.starts, text_offsets[-1])
        byte_starts = word_starts[words.offsets[doc_indices] + starts]
        byte_stops = np.minimum(
            word_starts[words.offsets[doc_indices] + stops],
            text_offsets[doc_indices + 1],
        )
        segment_sizes = np.diff(
            np.c_[byte_starts, byte_stops].ravel(), prepend=0, append=text_offsets[-1]
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        removed_sizes = np.bincount(
            doc_indices, byte_stops - byte_starts, len(chunk)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.bincount(
                    doc_indices, stops - starts, len(chunk)
                ).astype(np.int64),
                "longest_repeat": chunk["longest_repeat"],
                "removed": removed,
                "text": to_binary_array(
                    retained_bytes, text_offsets - sizes_to_offsets(removed_sizes)
                ).view(pa.string()),
            }
        )


def _group_equal_windows(
    hashes: np.ndarray, left_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return window indices grouped by hash and left label, as a ragged array in hash order."""
    order = np.argsort(hashes)
    is_group_start = group_start_mask(hashes[order])
    if (
        left_labels is not hashes
        and (group_start_mask(left_labels[order]) > is_group_start).any()
    ):
        order = np.lexsort((left_labels, hashes))
        is_group_start = group_start_mask(hashes[order], left_labels[order])
    return order, np.append(np.flatnonzero(is_group_start), len(order))


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, rows: int
) -> pa.Array:
    """Merge overlapping or adjacent spans per row. Each row's starts and stops must be sorted."""
    is_span_start = group_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], stops[np.roll(is_span_start, -1)]],
        names=["start", "stop"],
    )
    return to_list_array(
        spans, sizes_to_offsets(np.bincount(row_indices[is_span_start], minlength=rows))
    )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span."""
    starts, stops = (column.to_numpy() for column in spans.flatten().flatten())
    return (
        parent_indices(sizes_to_offsets(spans.value_lengths().to_numpy())),
        starts,
        stops,
    )


def _split_packets(packets: pa.Table) -> tuple[pa.Table, pa.Table]:
    return packets.filter(packets["is_note"]), packets.filter(
        pc.invert(packets["is_note"])
    )


def _build_packets(
    block_ids, buckets, payloads, is_note: bool = False
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array(block_ids, pa.int64()),
            "bucket": pa.array(buckets, pa.int32()),
            "is_note": np.full(len(block_ids), is_note),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
