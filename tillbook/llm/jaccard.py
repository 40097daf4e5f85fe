"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

Documents with identical n-gram sets are first deduplicated to one *representative*. The
representatives are shuffled by band hash, and every pair that shares a bucket is verified on its
full sets. Candidate pairs are never materialised as rows, and bucket sizes are not capped:

- A bucket's *leader* is its smallest `doc_id`, and buckets with the same leader form a
  *neighbourhood*. Each text is shuffled once for each of its few leaders, rather than once per
  band or candidate pair.
- Each neighbourhood is split into blocks of bounded size. Each pair of blocks is a *tile*, handled
  by one task that finds the pairs sharing a band and intersects their sets with a matrix product.
- A pair is counted exactly once, in the neighbourhood of its first shared band.

A neighbourhood with multiple blocks is *oversized*: its tile count would grow quadratically with
its size. Three exact pruning rules eliminate most of those tiles:

- A text is *unmatchable* if too many of its n-grams occur in no other text of any oversized
  neighbourhood. It is dropped from those neighbourhoods, which removes texts that only share
  boilerplate.
- When counting links, texts are compared with the neighbourhood's *core*, the n-grams that occur
  in most of its texts. Texts close enough to the core are pairwise similar and form a *clique*,
  whose link count follows from its size. Only pairs with a text outside the clique are verified.
- When only classes are needed, texts that are already connected are not compared.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    group_start_mask,
    chunks,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    pieces,
)
from tillbook.llm.corpus import deduplicate_documents, settle, select_texts
from tillbook.llm.words import ngram_hashes, split_words
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, build_salt_count_expr
from tillbook.sources.scratch import retain, scratch_scope

# Target block size within a neighbourhood, in documents or n-grams, whichever is reached first.
BLOCK_DOCUMENTS = 512
BLOCK_NGRAMS = 1 << 19
# Number of n-grams processed at a time when intersecting sets.
_STRIPE_SIZE = 4096
# Each MinHash function scans the whole chunk, so the chunk should fit in the CPU cache.
_SIGNATURE_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word n-gram sets meet the Jaccard `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Text is lowercased and split on ASCII whitespace. A text with fewer than
    `n` words is a single n-gram. Null texts and texts without words are never linked.
    """

    threshold: float = 0.8
    n: int = 5
    recall: float = 0.999
    max_hashes: int = 256

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows) that meets `recall` within `max_hashes`."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.n >= 1):
            raise ValueError(f"{self} is out of range.")
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows_per_band
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - miss_probability**num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(f"{self} needs more hashes to reach its recall.")


@scratch_scope()
def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` and, if `count_links` is set, `n_links`.

    `n_links` is the number of other similar documents, including exact duplicates. A class is a
    connected component of the similarity graph, identified by its smallest `doc_id`. Each null or
    empty text forms its own class.

    Rows with a null `doc_id` and extra columns are ignored. Rows that share a `doc_id` are treated
    as one document. Empty input returns no rows.
    """
    texts = select_texts(docs)
    members = _assign_representatives(texts, similarity)
    texts, neighbours = _find_candidates(texts, members, similarity)

    def find_links(block_plan: DataFrame) -> DataFrame:
        schema = "doc_id long, links long, anchor long"
        return _verify_tiles(
            texts, members, block_plan, partial(_tile_summary, similarity), schema
        )

    columns = ["doc_id", "coalesce(class_id, representative) AS class_id"]
    if count_links:
        if neighbours.filter("blocks > 1").isEmpty():
            linked = find_links(_with_block_range(neighbours, "0", "0"))
        else:
            cliques = _find_cliques(texts, members, neighbours, similarity)
            linked = cliques.union(
                find_links(_plan_blocks_outside_clique(neighbours, cliques))
            )
        link_counts = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
        classes = link_counts.join(_assign_classes(linked), "doc_id")
        columns.append("copies - 1 + coalesce(links, 0) AS n_links")
    else:
        # Comparing adjacent blocks connects most of an oversized neighbourhood. Only the remaining
        # texts are then compared with the whole neighbourhood.
        linked = find_links(
            _with_block_range(
                neighbours, "greatest(block - 1, 0)", "least(block + 1, blocks - 1)"
            )
        )
        classes = _assign_classes(linked)
        oversized = neighbours.filter("blocks > 2").drop("block", "blocks")
        if (
            not oversized.isEmpty()
            and not (
                remaining := _plan_blocks_outside_class(oversized, classes)
            ).isEmpty()
        ):
            classes = _assign_classes(linked.union(find_links(remaining)))
    classes = classes.withColumnRenamed("doc_id", "representative")
    return retain(
        settle(
            lookup_join(members, classes, "representative", "left").selectExpr(*columns)
        )
    )


@scratch_scope()
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of representatives and map each document to its representative.

    Returns (`doc_id`, `other_id`, `jaccard`) with the smaller id first, and (`doc_id`,
    `representative`). A representative is the smallest `doc_id` with a given n-gram set.
    """
    texts = select_texts(docs)
    members = retain(_assign_representatives(texts, similarity))
    texts, neighbours = _find_candidates(texts, members, similarity)
    block_plan = _with_block_range(neighbours, "0", "blocks - 1")
    schema = "doc_id long, other_id long, jaccard double"
    pairs = _verify_tiles(
        texts, members, block_plan, partial(_find_tile_pairs, similarity), schema
    )
    return retain(pairs), members.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each class, preserving all columns."""
    docs = deduplicate_documents(docs)
    classes = similarity_classes(docs, similarity, count_links=False)
    duplicates = settle(classes.filter("doc_id <> class_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


@scratch_scope()
def _assign_representatives(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `representative` and `copies`, plus `bands` for representatives."""
    schema = "doc_id long, ngrams long, digest long, check long, bands array<long>"
    signatures = settle(
        texts.mapInArrow(partial(_compute_signatures, similarity), schema)
    )
    dedup_keys = ["digest", "check", "ngrams"]
    groups = signatures.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    duplicate_groups = settle(groups.filter("copies > 1 AND ngrams > 0"))
    members = lookup_join(signatures, duplicate_groups, dedup_keys, "left").selectExpr(
        "doc_id",
        "ngrams",
        "coalesce(representative, doc_id) AS representative",
        "coalesce(copies, 1) AS copies",
        "IF(ngrams = 0 OR representative <> doc_id, NULL, bands) AS bands",
    )
    return retain(settle(members))


def _find_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the texts that share a bucket, and their neighbourhoods split into blocks.

    Unmatchable texts are dropped from oversized neighbourhoods.
    """
    neighbours = _build_neighbourhoods(members)
    # The candidate set grows with the corpus, so use a sort-merge join. This is the only shuffle
    # of the full corpus; later joins see only the candidates.
    texts = settle(
        texts.join(neighbours.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    neighbours = _assign_blocks(neighbours, ["leader"])
    oversized = neighbours.filter("blocks > 1")
    if oversized.isEmpty():
        return texts, neighbours
    oversized = lookup_join(
        oversized,
        _find_unmatchable_docs(texts, oversized, similarity),
        "doc_id",
        "left_anti",
    )
    candidates = (
        neighbours.filter("blocks = 1").unionByName(oversized).drop("block", "blocks")
    )
    return texts, _assign_blocks(settle(candidates), ["leader"])


def _find_unmatchable_docs(
    texts: DataFrame, oversized: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id`s that share too few n-grams with the rest of `oversized` to match."""
    sizes = settle(oversized.select("doc_id", "ngrams").distinct())
    candidate_texts = lookup_join(texts, sizes, "doc_id", "left_semi")
    unique_counts = (
        candidate_texts.mapInArrow(
            partial(_explode_ngrams, similarity.n), "doc_id long, ngram long"
        )
        .groupBy("ngram")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    is_unmatchable = F.expr("(ngrams - count) / ngrams") < similarity.threshold
    return settle(
        unique_counts.join(sizes, "doc_id").filter(is_unmatchable).select("doc_id")
    )


def _build_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return one row per `doc_id` and `leader`, with `ngrams` and the matching buckets (`led`).

    Texts with the same `class_id` are not compared. Each text starts in its own class.
    """
    bucket_rows = members.selectExpr("doc_id", "explode(bands) AS bucket")
    neighbours = settle(
        _filter_shared_buckets(bucket_rows)
        .groupBy("doc_id", "leader")
        .agg(F.collect_list("bucket").alias("led"))
        .join(members.select("doc_id", "ngrams"), "doc_id")
    )
    return neighbours.withColumn("class_id", F.col("doc_id"))


def _filter_shared_buckets(bucket_rows: DataFrame) -> DataFrame:
    """Keep buckets with more than one row, adding each bucket's smallest `doc_id` as `leader`.

    A window needs only one shuffle but sends a whole bucket to a single task. To avoid skew, the
    few hot buckets are aggregated and joined back instead.
    """
    leader = F.min("doc_id")
    size = F.count("*")
    window = Window.partitionBy("bucket")
    salt_count_expr = build_salt_count_expr(bucket_rows, ["bucket"])
    is_hot = F.expr(f"{salt_count_expr or 1} > 1")
    with_leaders = bucket_rows.filter(~is_hot).withColumns(
        {"leader": leader.over(window), "n": size.over(window)}
    )
    if salt_count_expr:
        hot_leaders = (
            bucket_rows.filter(is_hot)
            .groupBy("bucket")
            .agg(leader.alias("leader"), size.alias("n"))
        )
        with_leaders = with_leaders.unionByName(
            lookup_join(bucket_rows.filter(is_hot), settle(hot_leaders), "bucket")
        )
    return with_leaders.filter("n > 1").drop("n")


def _assign_blocks(neighbours: DataFrame, group: list[str]) -> DataFrame:
    """Add each group's block count (`blocks`) and hash each row into a `block`."""
    fractional_blocks = F.sum(
        F.greatest(F.col("ngrams") / BLOCK_NGRAMS, F.lit(1 / BLOCK_DOCUMENTS))
    )
    # Materialise the counts so that all rows see the same rounding of the floating-point sum.
    block_counts = settle(
        neighbours.groupBy(*group).agg(F.ceil(fractional_blocks).alias("blocks"))
    )
    return lookup_join(neighbours, block_counts, group).selectExpr(
        "*", "pmod(xxhash64(doc_id), blocks) block"
    )


def _with_block_range(neighbours: DataFrame, first: str, last: str) -> DataFrame:
    """Add the inclusive range of blocks (`first`, `last`) to compare each row with."""
    return neighbours.selectExpr(
        "*", f"bigint({first}) AS first", f"bigint({last}) AS last"
    )


@scratch_scope()
def _find_cliques(
    texts: DataFrame,
    members: DataFrame,
    neighbours: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `doc_id`, its `links` within its clique and the clique's smallest id (`anchor`).

    Each text is tested only in its largest oversized neighbourhood, so cliques are disjoint. The
    core is estimated from the neighbourhood's first block. A poor estimate leaves more pairs to
    verify in tiles but never produces a false positive.
    """
    largest_neighbourhood = F.expr("max(struct(blocks, leader, block)) AS home")
    assignments = settle(
        neighbours.filter("blocks > 1").groupBy("doc_id").agg(largest_neighbourhood)
    )
    candidate_texts = settle(
        texts.join(assignments, "doc_id").select("doc_id", "text", "home.*")
    )
    samples = candidate_texts.filter("block = 0").groupBy("leader")
    schema = "leader long, core binary"
    cores = settle(
        samples.applyInArrow(
            lambda sample: _find_core_ngrams(similarity, sample), schema
        )
    )
    with_cores = lookup_join(candidate_texts, cores, "leader")
    near_core = with_cores.mapInArrow(
        partial(_filter_near_core, similarity), "doc_id long, leader long"
    )
    near_core = settle(near_core.join(members.select("doc_id", "copies"), "doc_id"))
    totals = near_core.groupBy("leader").agg(
        F.min("doc_id").alias("anchor"), F.expr("sum(copies) n")
    )
    cliques = lookup_join(near_core, totals, "leader").selectExpr(
        "doc_id", "n - copies AS links", "anchor"
    )
    return retain(settle(cliques))


def _plan_blocks_outside_clique(neighbours: DataFrame, cliques: DataFrame) -> DataFrame:
    """Plan block comparisons, skipping pairs within each neighbourhood's largest clique, if any."""
    cliques = cliques.selectExpr("doc_id", "anchor AS class_id")
    affected_leaders = settle(
        lookup_join(neighbours, cliques, "doc_id", "left_semi")
        .select("leader")
        .distinct()
    )
    all_pairs_plan = _with_block_range(
        lookup_join(neighbours, affected_leaders, "leader", "left_anti"),
        "0",
        "blocks - 1",
    )
    with_cliques = lookup_join(
        neighbours, affected_leaders, "leader", "left_semi"
    ).drop("block", "blocks")
    return all_pairs_plan.union(
        _plan_blocks_outside_class(with_cliques, cliques).select(all_pairs_plan.columns)
    )


def _plan_blocks_outside_class(neighbours: DataFrame, classes: DataFrame) -> DataFrame:
    """Plan block comparisons, skipping pairs within each neighbourhood's largest class.

    Texts outside that class (flagged `stray`) are assigned to the first blocks, and the class is
    compared only with those blocks.
    """
    labelled = lookup_join(neighbours.drop("class_id"), classes, "doc_id", "left")
    labelled = settle(labelled.withColumn("class_id", F.coalesce("class_id", "doc_id")))
    largest_classes = (
        labelled.groupBy("leader", "class_id")
        .count()
        .groupBy("leader")
        .agg(F.expr("max(struct(count, class_id)).class_id AS largest"))
    )
    labelled = lookup_join(labelled, largest_classes, "leader").selectExpr(
        "*", "class_id <> largest AS stray"
    )
    labelled = settle(_assign_blocks(labelled, ["leader", "stray"]))
    block_counts = labelled.groupBy("leader").agg(
        F.expr("max(blocks) FILTER (WHERE stray) AS strays"),
        F.expr("max(blocks) FILTER (WHERE NOT stray) AS others"),
    )
    labelled = lookup_join(labelled, block_counts.dropna(), "leader")
    labelled = labelled.withColumn("block", F.expr("block + IF(stray, 0, strays)"))
    return settle(_with_block_range(labelled, "0", "strays + IF(stray, others, 0) - 1"))


def _verify_tiles(
    texts: DataFrame,
    members: DataFrame,
    block_plan: DataFrame,
    tile_func: Callable,
    schema: str,
) -> DataFrame:
    """Group the texts into tiles according to `block_plan` and apply `tile_func` to each tile."""
    assignments = (
        block_plan.groupBy("doc_id", "class_id")
        .agg(
            F.collect_list(F.struct("leader", "led", "block", "first", "last")).alias(
                "homes"
            )
        )
        .join(members.select("doc_id", "copies", "bands"), "doc_id")
    )
    tiles = (
        assignments.join(texts, "doc_id")
        .selectExpr("doc_id", "class_id", "text", "copies", "bands", "inline(homes)")
        .selectExpr("*", "explode(sequence(first, last)) AS facing")
        .selectExpr(
            "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
        )
        .drop("first", "last", "facing")
        .groupBy("leader", "low", "high")
    )
    return settle(tiles.applyInArrow(lambda tile: tile_func(tile), schema))


def _assign_classes(linked: DataFrame) -> DataFrame:
    """Return `doc_id` and `class_id` for the linked representatives, using connected components."""
    edges = linked.filter("doc_id <> anchor").selectExpr("doc_id AS a", "anchor AS b")
    components = connected_components(edges.distinct())
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, class_ids, "component").selectExpr(
        "node AS doc_id", "class_id"
    )


def _build_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of each text as a ragged array."""
    words = split_words(pc.utf8_lower(texts))
    sizes = np.diff(words.offsets)
    padding = np.where(sizes > 0, np.maximum(n - sizes, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    ngrams, offsets = ngram_hashes(padded, sizes_to_offsets(sizes + padding), n)
    for start, stop in pairwise(offsets.tolist()):
        ngrams[start:stop].sort()
    distinct_indices = np.flatnonzero(group_start_mask(ngrams, parent_indices(offsets)))
    return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _explode_ngrams(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        ngrams, offsets = _build_ngram_sets(chunk["text"], n)
        doc_ids = chunk["doc_id"].take(parent_indices(offsets))
        yield pa.record_batch({"doc_id": doc_ids, "ngram": ngrams.view(np.int64)})


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit digest and MinHash band hashes of each text's n-gram set."""
    num_bands, rows_per_band = similarity.banding()
    multipliers = (
        mix64(np.arange(num_bands * rows_per_band, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for chunk in chunks(batches, limit=_SIGNATURE_CHUNK_BYTES):
        ngrams, offsets = _build_ngram_sets(chunk["text"], similarity.n)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = ngrams.astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        band_hashes = np.arange(num_bands, dtype=np.uint64)[:, None]
        for row in minhashes.reshape(rows_per_band, num_bands, len(starts)):
            band_hashes = mix64(band_hashes) + row

        signature = np.zeros((len(chunk), 2 + num_bands), np.uint64)
        signature[non_empty, 0] = np.add.reduceat(ngrams, starts)
        signature[non_empty, 1] = np.add.reduceat(mix64(ngrams), starts)
        signature[non_empty, 2:] = mix64(band_hashes).T
        signature = signature.view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ngrams": np.diff(offsets),
                "digest": signature[:, 0],
                "check": signature[:, 1],
                "bands": to_list_array(
                    signature[:, 2:].ravel(), num_bands * np.arange(len(chunk) + 1)
                ),
            }
        )


def _find_core_ngrams(similarity: SimilarityConfig, sample: pa.Table) -> pa.Table:
    """Return the packed hashes of the n-grams that occur in more than half of the sampled texts."""
    texts = sample["text"].combine_chunks()
    ngram_sets = [
        _build_ngram_sets(texts[text_slice], similarity.n)[0]
        for text_slice in pieces(texts)
    ]
    ngrams, doc_freqs = np.unique(np.concatenate(ngram_sets), return_counts=True)
    core = ngrams[2 * doc_freqs > len(texts)]
    return pa.table({"leader": sample["leader"][:1], "core": [core.tobytes()]})


def _filter_near_core(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep texts that would still match the core with twice as many missing and extra n-grams.

    The intersection of two texts is at least the core minus both texts' missing n-grams, and their
    union is at most the core plus both texts' extra n-grams. This lower bound on their Jaccard
    similarity lies between the two ratios tested here, so any two texts that pass are similar.
    """
    for chunk in chunks(batches):
        ngrams, offsets = _build_ngram_sets(chunk["text"], similarity.n)
        is_near_core = []
        for doc_ngrams, packed_core in zip(
            np.split(ngrams, offsets[1:-1]), chunk["core"].to_pylist()
        ):
            core = np.frombuffer(packed_core, np.uint64)
            num_shared = len(np.intersect1d(doc_ngrams, core, assume_unique=True))
            num_missing = len(core) - num_shared
            num_extra = len(doc_ngrams) - num_shared
            is_near_core.append(
                (len(core) - 2 * num_missing) / (len(core) + 2 * num_extra)
                >= similarity.threshold
            )
        yield chunk.select(["doc_id", "leader"]).filter(pa.array(is_near_core))


def _find_tile_links(
    similarity: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return both row indices and the Jaccard similarity of each link assigned to this tile."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    in_neighbourhood = np.isin(bands, pc.list_flatten(tile["led"]).to_numpy())

    band_matches = bands[left, None] == bands[None, right]
    is_candidate = (
        band_matches.any(axis=2)
        & in_neighbourhood[left[:, None], band_matches.argmax(axis=2)]
    )
    class_ids = tile["class_id"].to_numpy()
    is_candidate &= class_ids[left, None] != class_ids[None, right]
    a, b = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    a, b = left[a], right[b]
    if not len(a):
        return a, b, np.zeros(0)
    candidate_rows, pair_indices = np.unique([a, b], return_inverse=True)
    jaccard = _jaccard(
        tile["text"].take(candidate_rows).combine_chunks(), similarity.n, *pair_indices
    )
    is_similar = jaccard >= similarity.threshold
    return a[is_similar], b[is_similar], jaccard[is_similar]


def _jaccard(texts: pa.Array, n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of texts indexed by `a` and `b`."""
    ngram_sets = [
        _build_ngram_sets(texts[text_slice], n) for text_slice in pieces(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in ngram_sets])
    ngrams = np.concatenate([ngrams for ngrams, _ in ngram_sets])
    order = np.argsort(ngrams)
    doc_freqs = np.diff(
        np.flatnonzero(group_start_mask(ngrams[order])), append=len(order)
    )
    # An n-gram found in every text adds 1 to each intersection; one found in a single text adds 0.
    is_informative = (doc_freqs > 1) & (doc_freqs < len(texts))
    rows = parent_indices(sizes_to_offsets(sizes))[
        order[np.repeat(is_informative, doc_freqs)]
    ]
    columns = parent_indices(sizes_to_offsets(doc_freqs[is_informative]))

    intersection_sizes = np.full(
        len(a), np.count_nonzero(doc_freqs == len(texts)), np.int64
    )
    for stripe in range(math.ceil(np.count_nonzero(is_informative) / _STRIPE_SIZE)):
        start, stop = np.searchsorted(
            columns, [stripe * _STRIPE_SIZE, (stripe + 1) * _STRIPE_SIZE]
        )
        incidence = np.zeros(
            (len(texts), columns[stop - 1] % _STRIPE_SIZE + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] % _STRIPE_SIZE] = 1
        intersection_sizes += (incidence @ incidence.T)[a, b].astype(np.int64)
    return intersection_sizes / (sizes[a] + sizes[b] - intersection_sizes)


def _find_tile_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    a, b, jaccard = _find_tile_links(similarity, tile)
    smaller_ids, larger_ids = np.sort(
        tile["doc_id"].to_numpy()[np.array([a, b])], axis=0
    )
    return pa.table({"doc_id": smaller_ids, "other_id": larger_ids, "jaccard": jaccard})


def _tile_summary(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the link count (`links`) and `anchor` of each linked document in the tile.

    The anchor is the smallest `doc_id` in the document's connected component within the tile.
    """
    tile = tile.sort_by("doc_id")
    a, b, _ = _find_tile_links(similarity, tile)
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    anchors = np.arange(len(tile))
    while (anchors[a] != anchors[b]).any():
        np.minimum.at(anchors, src, anchors[dst])
        anchors = anchors[anchors]
    doc_ids = tile["doc_id"].to_numpy()
    return pa.table(
        {"doc_id": doc_ids, "links": link_counts, "anchor": doc_ids[anchors]}
    ).filter(link_counts > 0)
