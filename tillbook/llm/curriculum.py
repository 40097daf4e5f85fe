"""Mix sources according to target weights that change over the course of training.

Training runs from time 0 to 1. A source's *schedule* gives its weight at equally spaced knots,
with linear interpolation between them. The schedule's integral is the source's overall weight,
which determines its target word count. The integral up to a given time is its *cumulative demand*:
how much of the target should have been consumed by then.

Each source's documents are put in a seeded random order, repeated every epoch. Each copy of a
document is placed at the time when cumulative demand reaches its midpoint, found by solving a
quadratic equation. A range-partitioned sort on those times gives the training order. Only
DataFrame functions are used and no window partition spans an entire source, so the corpus can be
heavily skewed toward one source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import deduplicate_documents, settle, select_texts
from tillbook.llm.words import NON_SPACE_WORD_PATTERN
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_row_number, with_running_totals
from tillbook.sources.scratch import retain, scratch_scope

# All sources start with equal weights and diverge, giving overall weights of 1, 2 and 3.
DRIFTING_SCHEDULES = ((2.0, 0.75, 0.5), (2.0, 2.0, 2.0), (2.0, 3.25, 3.5))


class MixPlan(NamedTuple):
    """The sampling and ordering plan for a data mix.

    `documents` has one row per document: `doc_id`, `size` in words, its source's `source_size`
    and `target`, and `taken`, the number of words sampled from it. `placements` has one row per
    sampled copy: `doc_id`, zero-based `epoch`, `position` in training time, and `step`, its
    zero-based index in the training order.
    """

    documents: DataFrame
    placements: DataFrame


def round_robin_schedules(
    schedules: Sequence[Sequence[float]] = DRIFTING_SCHEDULES,
) -> Column:
    """Assign schedules to sources round-robin by `source_rank`."""
    choices = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return F.get(choices, (F.col("source_rank") % len(schedules)).cast("int"))


@scratch_scope()
def plan_mix(
    docs: DataFrame,
    schedule: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents to train on, how many times and in what order.

    `schedule` is an array of two or more weights, computed from `source` or `source_rank`. The
    rank is zero-based in code point order, with null treated as a separate source ranked last.
    The default is `round_robin_schedules()`. A total of `budget` times the corpus word count is
    allocated to sources in proportion to their overall weights. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed.

    Documents are never split, so a source misses its target by at most half a document. Words are
    delimited by ASCII whitespace, and documents with no words, such as null text, are never
    sampled. Ties in position are broken by `doc_id`, and the result is deterministic.

    Extra columns and rows with a null `doc_id` are ignored, rows are deduplicated by `doc_id`,
    and empty input produces empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and max_epochs must be at least 1."
        )
    doc_sizes = settle(
        select_texts(docs, "source").select(
            "doc_id",
            # Non-null join key whose sort order determines the source rank.
            F.expr("coalesce(concat('+', source), '~')").alias("source_key"),
            F.regexp_count("text", F.lit(NON_SPACE_WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _build_source_schedules(
        doc_sizes, round_robin_schedules() if schedule is None else schedule
    )
    sources = _with_targets(sources, budget, max_epochs)

    hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    cumulative = with_running_totals(
        hashed, ["source_key"], ["draw", "doc_id"], {"through": "size"}
    )
    cumulative = settle(
        lookup_join(cumulative, sources, "source_key").drop("source_key", "draw")
    )
    copies = (
        cumulative.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + through - size / 2 AS middle")
        .filter("size > 0 AND middle < target")
    )
    positions = _with_position(copies).select("doc_id", "epoch", "position")
    placements = settle(
        with_row_number(positions, ["position", "doc_id", "epoch"], "step", start=0)
    )

    documents = cumulative.join(
        placements.groupBy("doc_id").count(), "doc_id", "left"
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * coalesce(count, 0) AS taken"
    )
    return MixPlan(retain(settle(documents)), retain(placements))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the document copies sampled by `plan_mix`, with all columns, in training order."""
    docs = deduplicate_documents(docs)
    steps = plan_mix(docs, **options).placements.select("doc_id", "step")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(steps.hint("merge"), "doc_id").orderBy("step").select("row.*")


def _build_source_schedules(doc_sizes: DataFrame, schedule: Column) -> DataFrame:
    """Compute each source's size, `schedule`, `weight` and cumulative `areas` at each knot."""
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    cumsum = "aggregate(sequence(0, n), 0D, (total, i) -> total + schedule[i])"
    sources = settle(
        with_row_number(sources, ["source_key"], "source_rank", start=0)
        .selectExpr(
            "*", "IF(source_key = '~', NULL, substring(source_key, 2)) AS source"
        )
        .select(
            "source_key",
            "source_size",
            schedule.cast("array<double>").alias("schedule"),
        )
        .selectExpr(
            "*",
            f"transform(schedule, (w, n) -> {cumsum} - (schedule[0] + w) / 2) AS areas",
        )
        .selectExpr(
            "*", "try_divide(try_element_at(areas, -1), size(areas) - 1) AS weight"
        )
    )
    is_valid = (
        "size(schedule) > 1 AND forall(schedule, w -> w >= 0 AND w < double('inf'))"
    )
    if not sources.filter(f"({is_valid}) IS NOT TRUE").isEmpty():
        raise ValueError(
            "Every source needs a schedule of two or more weights, none negative."
        )
    return sources


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    The words per unit of weight increase until uncapped sources absorb the remaining budget.
    """
    max_words = max_epochs * F.col("source_size")
    weight = F.col("weight")
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = max_words <= rate * weight
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            # Sum as decimals so the result doesn't depend on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), rate * weight)
            )
        rate = max(rate, (budget * total_words - capped_words) / float(uncapped_weight))
        prev_num_capped = num_capped


def _with_position(copies: DataFrame) -> DataFrame:
    """Add `position`, the time when cumulative demand reaches `middle` out of `target` words.

    Within a schedule segment the weight is `w + slope * x`, so cumulative demand grows by
    `w * x + slope * x^2 / 2`. This form of the quadratic formula also holds for a slope of 0.
    """
    root = "try_divide(2 * rest, w + sqrt(greatest(w * w + 2 * slope * rest, 0)))"
    return (
        copies.selectExpr("*", "middle / target * element_at(areas, -1) AS due")
        .selectExpr("*", "size(filter(areas, area -> area < due)) - 1 AS knot")
        .selectExpr(
            "*",
            "due - areas[knot] AS rest",
            "schedule[knot] AS w",
            "schedule[knot + 1] - schedule[knot] AS slope",
        )
        .selectExpr(
            "*", f"(knot + coalesce({root}, 0)) / (size(areas) - 1) AS position"
        )
    )
