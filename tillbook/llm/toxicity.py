"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose features are the presence of words and word
stems, plus the probabilities of the preceding categories. Models are trained on *out-of-fold*
probabilities, which the preceding models predicted for held-out examples. In-sample probabilities
would be overly optimistic and cause later models to overweight them on unseen text.

Spark draws a bounded sample of the labelled documents and selects the most predictive features.
The models are fitted on that small matrix, and each text is then scored in full without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    chunks,
    distinct,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    pieces,
    lookup_indices,
)
from tillbook.llm.corpus import (
    deduplicate_documents,
    deduplicate_by_key,
    sanitize_text,
    settle,
    select_texts,
)
from tillbook.llm.logistic import Examples, fit_logistic, min_predictive_rate
from tillbook.llm.words import Words, ngram_hashes, tokenize
from tillbook.sources.scratch import scratch_scope

STEM_BYTES = 6
# Number of MinHashes over five-word shingles. Examples that match on any one are duplicates.
DEDUP_SKETCHES = 4

# Seed keywords that assign a category to text already labelled toxic. They are only used to label
# training examples; the features that predict a category in new text, in any language, are learned.
CATEGORY_SEEDS = {
    "profanity": "arse asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threat": "beat burn destroy hurt kill murder punch shoot stab strangle",
    "insult": "clown coward dumb fool idiot ignorant imbecile jerk liar loser moron stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum trash vermin vile worthless",
}


def categories_from_seeds(
    seeds: Mapping[str, str] = CATEGORY_SEEDS,
) -> dict[str, Column]:
    """Derive category conditions from a binary `toxic` label: one per seed list, then `toxic`."""
    is_toxic = F.col("toxic").cast("boolean")
    categories = {}
    for name, words in seeds.items():
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words.split()))})\b"
        categories[name] = is_toxic & F.col("text").rlike(pattern)
    return categories | {"toxic": is_toxic}


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain whose last category determines whether a text is toxic.

    Each category's `weights` are the coefficients for the `vocabulary`, the intercept and the
    preceding categories. Its `accuracy` is the out-of-fold accuracy on the training examples.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]
    accuracy: tuple[float, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        text_idx, features = _extract_features(tokenize(texts))
        feature_idx = lookup_indices(features, self.vocabulary)
        num_cols = max(len(self.vocabulary), 1)
        flat_idx = distinct(
            text_idx[feature_idx >= 0] * num_cols + feature_idx[feature_idx >= 0]
        )
        examples = Examples(
            *divmod(flat_idx, num_cols), len(self.vocabulary), np.ones((len(texts), 1))
        )
        for weights in self.weights:
            examples = examples.extended(examples.probabilities(weights))
        return examples.dense[:, 1:]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column] | Sequence[str] | None = None,
    max_examples: int = 50_000,
    max_features: int = 4096,
    folds: int = 4,
) -> ToxicityChain:
    """Fit a classifier chain on up to `max_examples` labelled documents, sampled by id hash.

    `categories` lists, in chain order, either 0/1 columns of `labels` or named conditions on those
    columns and `text`. It defaults to `categories_from_seeds()`. Null labels and labels with no
    matching document are ignored. Labels are deduplicated by `doc_id`, and exact and near-duplicate
    texts count once. With no training examples, all predicted probabilities are low.
    """
    if categories is None:
        categories = categories_from_seeds()
    elif not isinstance(categories, Mapping):
        categories = {name: F.col(name) for name in categories}
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    with scratch_scope():
        sample = _sample_examples(
            select_texts(docs), labels, list(categories.values()), max_examples
        )
        vocabulary, examples, targets = _build_design_matrix(
            sample, len(categories), max_features
        )

    fold_ids = np.arange(len(targets)) % folds
    weights, accuracy = [], []
    for target in targets.T:
        oof_probs = np.zeros(len(target))
        for held_out in (fold_ids == fold for fold in range(folds)):
            fold_weights = fit_logistic(examples.subset(~held_out), target[~held_out])
            oof_probs[held_out] = examples.subset(held_out).probabilities(fold_weights)
        weights.append(fit_logistic(examples, target))
        accuracy.append(int(((oof_probs >= 0.5) == target).sum()) / max(len(target), 1))
        examples = examples.extended(oof_probs)
    return ToxicityChain(tuple(categories), vocabulary, tuple(weights), tuple(accuracy))


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id`, `toxic` flag and `p_<category>` probabilities.

    Null or empty text scores the same as any text with no vocabulary features, and length alone
    does not affect the score. A probability equal to the threshold counts as toxic.

    Rows with a null `doc_id` and extra columns are ignored, and rows are deduplicated by `doc_id`.
    Empty input produces empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", _predict_probabilities(chain, F.col("text")).alias("p")
    )
    return scored.select(
        "doc_id",
        (F.element_at("p", -1) >= threshold).alias("toxic"),
        *[F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(chain.categories)],
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out toxic documents, preserving all columns."""
    toxicity = F.element_at(_predict_probabilities(chain, sanitize_text("text")), -1)
    return deduplicate_documents(docs).filter(toxicity < threshold)


def _predict_probabilities(chain: ToxicityChain, text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        batch_probs = [
            chain.predict(texts[batch_slice]).ravel() for batch_slice in pieces(texts)
        ]
        offsets = len(chain.categories) * np.arange(len(texts) + 1)
        return to_list_array(np.concatenate([np.zeros(0), *batch_probs]), offsets)

    return predict(text)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for all words, plus stems of words of `STEM_BYTES` or more."""
    text_idx = parent_indices(words.offsets)
    has_stem = words.ends - words.starts >= STEM_BYTES
    stem_hashes = mix64(words.stems(STEM_BYTES).hashes()[has_stem])
    return np.append(text_idx, text_idx[has_stem]), np.append(
        words.hashes(), stem_hashes
    ).view(np.int64)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, targets: list[Column], limit: int
) -> DataFrame:
    """Return a deduplicated training sample with `doc_id`, `targets` and distinct `features`."""
    labels = deduplicate_by_key(labels.drop("text"), "doc_id")
    targets = F.array(*[target.cast("boolean") for target in targets])
    valid_labels = labels.withColumn("text", F.lit("")).filter(
        F.forall(targets, F.isnotnull)
    )
    valid_labels = settle(
        valid_labels.drop("text").join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter by hash so the sort stays bounded regardless of the number of labels.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * limit + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
    examples = texts.join(F.broadcast(sampled), "doc_id")
    examples = examples.select("doc_id", "text", targets.alias("targets"))
    schema = "doc_id long, targets array<boolean>, features array<long>, sketches array<long>"
    examples = settle(examples.mapInArrow(_featurize_batches, schema))

    # Duplicates would make one text's rare words look predictive and cause leakage across folds.
    sketches = examples.selectExpr("doc_id", "explode(sketches) AS sketch")
    min_doc_ids = sketches.groupBy("sketch").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = (
        min_doc_ids.groupBy("doc_id").count().filter(F.col("count") == DEDUP_SKETCHES)
    )
    return examples.join(F.broadcast(settle(canonical_ids)), "doc_id", "left_semi")


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize(chunk["text"])
        text_idx, features = _extract_features(words)
        vocabulary, feature_idx = np.unique(features, return_inverse=True)
        num_cols = max(len(vocabulary), 1)
        text_idx, feature_idx = divmod(
            distinct(text_idx * num_cols + feature_idx), num_cols
        )

        # Texts too short for a shingle fall back to their id, so they aren't treated as duplicates.
        shingles, offsets = ngram_hashes(words.hashes(), words.offsets, 5)
        is_short = np.diff(offsets) == 0
        doc_ids = chunk["doc_id"].to_numpy().view(np.uint64)
        shingles = np.insert(shingles, offsets[:-1][is_short], doc_ids[is_short])
        shingle_starts = sizes_to_offsets(np.diff(offsets) + is_short)[:-1]
        sketches = np.empty((len(chunk), DEDUP_SKETCHES), np.uint64)
        for sketch in sketches.T:
            shingles = mix64(shingles)
            sketch[:] = np.minimum.reduceat(shingles, shingle_starts)
        row_idx = np.arange(len(chunk) + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "targets": chunk["targets"],
                "features": to_list_array(
                    vocabulary[feature_idx], np.searchsorted(text_idx, row_idx)
                ),
                "sketches": to_list_array(
                    sketches.view(np.int64).ravel(), DEDUP_SKETCHES * row_idx
                ),
            }
        )


def _build_design_matrix(
    sample: DataFrame, num_categories: int, limit: int
) -> tuple[np.ndarray, Examples, np.ndarray]:
    """Return the `limit` features most predictive of any category, the design matrix and targets."""
    positive_aggs = [
        F.count_if(F.col("targets")[k]).alias(f"positive_{k}")
        for k in range(num_categories)
    ]
    num_examples, *positive_totals = sample.agg(F.count("*"), *positive_aggs).first()
    doc_features = sample.selectExpr(
        "doc_id", "targets", "explode(features) AS feature"
    )
    feature_counts = doc_features.groupBy("feature").agg(
        F.count("*").alias("n"), *positive_aggs
    )
    # Poisson deviance: how far a feature's positive count exceeds that expected from its frequency.
    deviances = [F.lit(0.0)]
    for k, total in enumerate(positive_totals):
        observed = F.col(f"positive_{k}")
        doc_freq = F.col("n")
        base_rate = total / max(num_examples, 1)
        deviance = (
            observed * F.log(F.try_divide(observed, doc_freq * base_rate))
            - observed
            + doc_freq * base_rate
        )
        deviances.append(
            F.when(observed >= doc_freq * min_predictive_rate(base_rate), deviance)
        )
    feature_scores = feature_counts.select(
        "feature", F.greatest(*deviances).alias("surprise")
    )
    top_features = (
        feature_scores.filter("surprise > 0")
        .orderBy(F.desc("surprise"), "feature")
        .limit(limit)
    )
    top_features = settle(top_features.select("feature"))

    vocabulary = np.sort(top_features.toArrow()["feature"].to_numpy())
    nonzeros = (
        doc_features.join(F.broadcast(top_features), "feature")
        .select("doc_id", "feature")
        .toArrow()
    )
    nonzeros = nonzeros.sort_by([("doc_id", "ascending"), ("feature", "ascending")])
    rows = sample.select("doc_id", "targets", F.hash("doc_id").alias("draw")).toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    examples = Examples(
        lookup_indices(nonzeros["doc_id"].to_numpy(), rows["doc_id"].to_numpy()),
        lookup_indices(nonzeros["feature"].to_numpy(), vocabulary),
        len(vocabulary),
        np.ones((num_examples, 1)),
    )
    return (
        vocabulary,
        examples,
        pc.list_flatten(rows["targets"])
        .to_numpy()
        .reshape(num_examples, num_categories),
    )
