"""Tests for the banded LSH similarity join against brute-force Jaccard comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.samples import make_corpus, random_text
from tests.plain import reference_connected_components
from tests.support import get_physical_plan, collect_sorted
from tillbook.llm import jaccard
from tillbook.llm.jaccard import SimilarityConfig


@pytest.fixture(scope="module")
def texts() -> dict:
    """Return borderline near duplicates, exact duplicates, a transitive chain and edge cases."""
    rng = random.Random(1)
    base_words, chain_words, long_doc_words = (
        random_text(rng, num_words).split() for num_words in (120, 200, 60_000)
    )
    rows = [random_text(rng, 30) for _ in range(20)]
    for _ in range(70):
        edit_positions = rng.sample(range(len(base_words)), rng.randrange(4))
        rows.append(
            " ".join(
                "edit" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    rows += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    rows += [" ".join(long_doc_words), "\n".join(long_doc_words[500:]).upper()]
    # The first pair shares 4/5 shingles (at the threshold); the second shares 3/4 (below it).
    rows += ["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"]
    rows += [None, "", " ", "one two", "One  two", "two one", "x " * 9, "x " * 20]
    return dict(zip(rng.sample(range(-100, 1000), len(rows)), rows))


def expected_classes_and_links(texts: dict) -> list[tuple]:
    pairs = plain.find_similar_pairs(texts)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    class_ids = {
        doc_id: min(component)
        for component in reference_connected_components(list(pairs))
        for doc_id in component
    }
    return sorted(
        (doc_id, class_ids.get(doc_id, doc_id), link_counts[doc_id]) for doc_id in texts
    )


def test_classes_and_links_match_reference_across_tiles(
    spark, as_if_large, monkeypatch, texts
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 12)
    assert collect_sorted(
        jaccard.similarity_classes(make_corpus(spark, texts))
    ) == expected_classes_and_links(texts)


def test_band_hashes_are_shuffled_once_and_edge_case_rows_add_no_links(
    spark, as_if_large, monkeypatch
):
    plans, original_settle = [], jaccard.settle

    def settle_spy(df):
        plans.append(get_physical_plan(df))
        return original_settle(df)

    monkeypatch.setattr(jaccard, "settle", settle_spy)
    rng = random.Random(6)
    duplicate_text = random_text(rng, 100, 10**9)
    unique_text = random_text(rng, 100, 10**9)
    texts = {
        1: f"{duplicate_text} more",
        2: duplicate_text,
        3: duplicate_text,
        4: unique_text,
        5: None,
        6: None,
        7: "",
        8: " ",
    }
    edge_case_rows = [(None, unique_text), (4, unique_text), (1, "shorter")]
    docs = spark.createDataFrame(
        [*texts.items(), *edge_case_rows], "doc_id long, text string"
    )
    assert collect_sorted(
        jaccard.similarity_classes(docs)
    ) == expected_classes_and_links(texts)
    assert sum(plan.count("Generate explode(bands") for plan in plans) == 1


def test_skewed_bucket_has_one_leader_and_spans_partitions(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.joins.HOT_KEY_SAMPLE", 1.0)
    bucket_expr = (
        "CASE WHEN id % 2 = 1 THEN -1 WHEN id < 100 THEN id DIV 4 ELSE id END AS bucket"
    )
    banded_df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS doc_id", bucket_expr
    )
    shared_buckets_df = jaccard._filter_shared_buckets(banded_df)
    assert collect_sorted(shared_buckets_df.select("doc_id", "leader")) == [
        (doc_id, 1 if doc_id % 2 else doc_id // 4 * 4)
        for doc_id in range(1000)
        if doc_id % 2 or doc_id < 100
    ]
    bucket_partitions = shared_buckets_df.select(
        "bucket", F.spark_partition_id().alias("task")
    ).collect()
    assert (
        len(
            {
                partition_id
                for bucket_id, partition_id in bucket_partitions
                if bucket_id == -1
            }
        )
        == 4
    )


@pytest.fixture
def sent(spark, monkeypatch):
    """Return an accumulator counting rows sent to tiles, using a block size of ten documents."""
    row_count = spark.sparkContext.accumulator(0)
    original_tile_summary = jaccard._tile_summary

    def tile_summary_spy(similarity, tile):
        row_count.add(len(tile))
        return original_tile_summary(similarity, tile)

    monkeypatch.setattr(jaccard, "_tile_summary", tile_summary_spy)
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 10)
    return row_count


def test_skips_comparing_texts_that_only_share_boilerplate(spark, sent):
    rng = random.Random(5)
    boilerplate = random_text(rng, 100, 10**9)
    texts = {
        doc_id: f"{boilerplate} {random_text(rng, 25, 10**9)}" for doc_id in range(300)
    }
    # Add a pair exactly at the threshold, and near duplicates of two existing documents.
    texts |= {300: boilerplate, 301: f"{boilerplate} {random_text(rng, 24, 10**9)}"}
    texts |= {302: f"{texts[7]} more", 303: f"{texts[8]} more"}
    assert collect_sorted(
        jaccard.similarity_classes(make_corpus(spark, texts))
    ) == expected_classes_and_links(texts)
    assert sent.value < len(texts) / 2


def test_counts_clique_links_without_pairwise_comparison(spark, sent):
    rng = random.Random(4)
    prefix = random_text(rng, 100, 10**9)
    texts = {doc_id: f"{prefix} own{doc_id % 280}" for doc_id in range(300)}
    # The pair with 12-word suffixes is exactly at the threshold; longer ones are outside the clique.
    suffix_lengths = [12, 12, 13, 13, 23, 24]
    texts |= {
        300 + i: f"{prefix} {random_text(rng, num_words, 10**9)}"
        for i, num_words in enumerate(suffix_lengths)
    }
    assert collect_sorted(
        jaccard.similarity_classes(make_corpus(spark, texts))
    ) == expected_classes_and_links(texts)
    # Comparing all pairs would send each text to 29 tiles.
    assert sent.value < 3 * len(texts)


def test_disabling_link_counts_skips_tiles_without_changing_classes(spark, monkeypatch):
    rng = random.Random(3)
    prefix = random_text(rng, 100)
    texts = {doc_id: f"{prefix} own{doc_id}" for doc_id in range(300)}
    for doc_id in range(300, 340, 2):
        suffix = random_text(rng, 26)
        texts |= {doc_id: f"{prefix} {suffix}", doc_id + 1: f"{prefix} {suffix} more"}
    # With a single band, most pairs with long suffixes collide only in the large cluster's bucket.
    single_band_config = SimilarityConfig(recall=0.75, max_hashes=1)
    expected = collect_sorted(
        jaccard.similarity_classes(make_corpus(spark, texts), single_band_config).drop(
            "n_links"
        )
    )
    assert sum(doc_id - 1 == class_id for doc_id, class_id in expected[300:]) > 17
    tile_count = spark.sparkContext.accumulator(0)
    original_tile_summary = jaccard._tile_summary

    def tile_summary_spy(*args):
        tile_count.add(1)
        return original_tile_summary(*args)

    monkeypatch.setattr(jaccard, "_tile_summary", tile_summary_spy)
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 10)
    actual_df = jaccard.similarity_classes(
        make_corpus(spark, texts), single_band_config, count_links=False
    )
    assert collect_sorted(actual_df) == expected
    assert tile_count.value < 34 * 35 / 2 / 2


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(threshold=0.5, n=2)]
)
def test_representative_pairs_preserve_all_links(spark, texts, similarity):
    pairs_df, members_df = jaccard.similar_pairs(make_corpus(spark, texts), similarity)
    representative_by_id = dict(members_df.collect())
    expected = {
        (*sorted(map(representative_by_id.get, pair)), score)
        for pair, score in plain.find_similar_pairs(
            texts, similarity.threshold, similarity.n
        ).items()
        if score < 1
    }
    assert collect_sorted(pairs_df) == sorted(expected)


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rng, texts = random.Random(2), {}
    for pair_index in range(1500):
        words = random_text(rng, 49, 10**9).split()
        texts |= {
            2 * pair_index: " ".join(words),
            2 * pair_index + 1: " ".join(words[:40]),
        }
    pairs_df, _ = jaccard.similar_pairs(make_corpus(spark, texts))
    assert {score for *_, score in collect_sorted(pairs_df)} == {0.8}
    assert pairs_df.count() >= 1500 * 0.995


def test_derives_banding_from_target_recall():
    assert SimilarityConfig().banding() == (30, 7)
    assert SimilarityConfig(recall=0.9).banding() == (21, 10)
    with pytest.raises(ValueError, match="more hashes"):
        SimilarityConfig(threshold=0.01).banding()
