"""License detection with prioritized rules, using only built-in DataFrame functions.

Text is normalized by lowercasing A to Z and collapsing ASCII punctuation and whitespace to single
spaces, so rules match regardless of how a notice is wrapped, quoted or commented out. Then:

1. A prefilter intersects the words with the rules' keywords, and only rules whose keywords are all
   present are evaluated. Most documents have no candidate rules.
2. Each match is a *detection*, a span of words.
3. A detection is suppressed if it overlaps one of higher priority, or is contained in one of the
   same priority. For identical spans, the earlier rule takes precedence.

*Base phrases* are counted at every occurrence, and neither suppress nor are suppressed. Only
detections are shuffled, never the texts.
"""

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import select_texts
from tillbook.llm.license_rules import (
    BASE_PHRASES,
    CONFIDENCE,
    RULES,
    Priority,
    LicenseRule,
)

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BASE = 0
_RULES_SCHEMA = (
    "array<struct<number: int, label: string, priority: int, confidence: double, "
    "keywords: array<string>, pattern: string>>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full text of each document for licenses. Return one row per document with:

    - `doc_id` and `n_words`;
    - `n_base`, the number of `base` phrase occurrences, and `first_word` and `last_word`, the
      zero-based start offsets of the first and last occurrence, or null if there are none;
    - `base_labels` and `labels` (base and rule labels combined), as sorted arrays;
    - `score`, the highest confidence of any detection, or 0;
    - `detections`, the unsuppressed rule matches: `start`, `stop` (exclusive) and `label`.

    A null or empty text has no words and no labels.

    Rows without a `doc_id` and extra columns are ignored. Rows that share a `doc_id` are treated
    as one document. Empty input returns no rows.
    """
    base_rules = [
        LicenseRule(label, _BASE, phrase, phrase) for phrase, label in base.items()
    ]
    matches_df = _find_matches(select_texts(docs), [*base_rules, *rules])
    matches_df = matches_df.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )
    is_base = F.col("priority") == _BASE
    is_valid_match = ~is_base & ~F.col("suppressed") & F.col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("label"))))

    return matches_df.groupBy("doc_id", "n_words").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_valid_match).alias("labels"),
        F.max(
            F.when(is_base | is_valid_match, F.col("confidence")).otherwise(0.0)
        ).alias("score"),
        F.sort_array(
            F.collect_list(F.when(is_valid_match, F.struct("start", "stop", "label")))
        ).alias("detections"),
    )


def _build_rules_literal(rules: Sequence[LicenseRule]) -> Column:
    """Build a literal array of rules. Patterns consume the leading space, not the trailing one."""
    entries = [
        {
            "number": index,
            "label": rule.label,
            "priority": int(rule.priority),
            "confidence": CONFIDENCE[rule.priority or Priority.NAME],
            "keywords": rule.keywords.split(),
            "pattern": f" (?:{rule.pattern})(?= )",
        }
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), _RULES_SCHEMA)


def _find_matches(texts: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, plus a row with null rule fields for each unmatched document."""
    keywords = F.lit(sorted({word for rule in rules for word in rule.keywords.split()}))
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lowercased, _WORD_SEPARATOR_PATTERN), "")
    candidate_rules = F.filter(
        _build_rules_literal(rules),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains("hits", word)
        ),
    )
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    rule_matches = F.transform(
        "rules",
        lambda rule: rule.dropFields("keywords", "pattern").withField(
            "places", _match_spans(F.col("spaced"), rule["pattern"])
        ),
    )
    cumulative_window = Window.partitionBy("doc_id", "number").orderBy("nth")
    return (
        # A generator stops the optimizer from re-splitting the text for every use of `words`.
        texts.select("doc_id", F.explode_outer(F.array(words)).alias("words"))
        .withColumn("hits", F.array_intersect("words", keywords.cast("array<string>")))
        .withColumn("rules", F.when(F.size("hits") > 0, candidate_rules))
        .withColumn("spaced", F.when(F.size("rules") > 0, padded_text))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.inline_outer(
                F.filter(rule_matches, lambda rule: F.size(rule["places"]) > 0)
            ),
        )
        .selectExpr("*", "posexplode_outer(places) AS (nth, place)")
        .drop("places")
        .repartition("doc_id")
        .withColumn(
            "stop",
            F.sum(F.col("place.gap") + F.col("place.length")).over(cumulative_window),
        )
        .withColumn("start", F.col("stop") - F.col("place.length"))
    )


def _match_spans(padded_text: Column, pattern: Column) -> Column:
    """Return each match's `length` and its `gap` from the previous match, both in words."""

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    spans = F.zip_with(
        F.split(padded_text, pattern),
        F.regexp_extract_all(padded_text, pattern, 0),
        lambda gap, match: F.struct(
            count_words(gap).alias("gap"), count_words(match).alias("length")
        ),
    )
    return F.filter(spans, lambda span: span["length"].isNotNull())


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag detections suppressed by another, using two window passes instead of a self-join."""
    start = F.col("start")
    stop = F.col("stop")
    row_priority = F.col("priority")
    preceding_rows = Window.partitionBy("doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_rows.orderBy(start, stop.desc(), "number")
    reverse_window = preceding_rows.orderBy(start.desc(), stop, F.desc("number"))
    suppressed = F.lit(False)
    for priority in sorted(map(int, priorities)):
        max_prev_stop = F.max(F.when(row_priority == priority, stop)).over(
            forward_window
        )
        next_start = F.min(F.when(row_priority == priority, start)).over(reverse_window)
        suppressed |= (row_priority == priority) & (max_prev_stop >= stop)
        suppressed |= (row_priority < priority) & (
            (max_prev_stop > start) | (next_start < stop)
        )
    return F.coalesce(suppressed, F.lit(False))
