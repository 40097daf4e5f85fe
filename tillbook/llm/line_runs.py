"""Deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Hash each line and select the minimum of every window of `min_lines` consecutive hashes as a
   *fingerprint*. Identical windows select the same line, so repeated runs of that length are
   guaranteed to share a fingerprint. A document with fewer lines is treated as one window. Long
   lines are also fingerprinted, which guarantees that a shorter run of `min_words` words has a
   fingerprint at its longest line.
2. Group positions by fingerprint and drop fingerprints that occur only once.
3. Extend the matches in both directions. This avoids pairwise comparison, because one fingerprint
   may occur in most documents. All positions are extended by the same numbers of lines before and
   after, and those with identical content are matched to their earliest occurrence.
4. Merge each document's overlapping matches into maximal runs and remove them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import settle, select_texts
from tillbook.llm.words import NON_SPACE_WORD_PATTERN
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import retain, scratch_scope

_LINES_SQL = r"split(text, '\n')"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove every long run of lines that duplicates one starting earlier in the corpus.

    A run is long if it has at least `min_lines` lines or `min_words` whitespace-separated words.
    A document below both thresholds has its lines removed if it duplicates an earlier document.

    Occurrences are ordered by `doc_id` and then line number, and the first one is kept. Runs are
    detected on the original input. Lines are split on line feeds and compared by hash, after
    trimming spaces, tabs and carriage returns. Blank lines neither count toward nor break a run,
    and are removed only inside one. A null text is treated as empty, which is one blank line.

    Returns `doc_id`, `n_lines`, `n_removed`, the remaining `text` and `runs` for each document.
    Each run has its zero-based `first` and `last` line and the `source` document of its start.

    Rows without a `doc_id` and extra columns are ignored. Rows that share a `doc_id` are treated
    as one document. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError(f"A run needs at least one line, not {min_lines}.")
    if min_words < 1:
        raise ValueError(f"A run needs at least one word, not {min_words}.")
    texts = select_texts(docs)
    removed_lines = "flatten(transform(runs, run -> sequence(run.first, run.last)))"
    # The runs table grows with the corpus, so use a sort-merge join regardless of input size.
    runs_df = _repeated_runs(texts, min_lines, min_words).hint("merge")
    return (
        texts.join(runs_df, "doc_id", "left")
        .selectExpr(
            "doc_id", f"{_LINES_SQL} AS lines", "coalesce(runs, array()) AS runs"
        )
        .selectExpr(
            "*", f"array_except(sequence(0, size(lines) - 1), {removed_lines}) AS kept"
        )
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_removed",
            r"array_join(transform(kept, number -> lines[number]), '\n') AS text",
            "runs",
        )
    )


@scratch_scope()
def _repeated_runs(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return `doc_id` and `runs` for each document that contains duplicate runs."""
    positions_df = settle(_compute_fingerprints(texts, window, min_words))
    shared_fingerprints_df = (
        positions_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matched_df = lookup_join(
        positions_df, shared_fingerprints_df, "fingerprint", "left_semi"
    )
    candidates_df = settle(_expand_to_runs(matched_df, window, min_words))
    earliest_df = (
        candidates_df.groupBy("content")
        .agg(
            F.min(F.struct("doc_id", "first")).alias("earliest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    duplicates_df = lookup_join(candidates_df, earliest_df, "content").filter(
        "struct(doc_id, first) > earliest"
    )

    doc_window = Window.partitionBy("doc_id").orderBy("first", "last")
    # Use a running maximum: matches can be nested, so the previous one may not end last.
    max_prev_last = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.col("first") > F.coalesce(max_prev_last, F.lit(-1))
    source = "min_by(source, struct(first, -last))"
    runs_df = (
        duplicates_df.select(
            "doc_id", "first", "last", F.col("earliest.doc_id").alias("source")
        )
        .withColumn("opens", is_run_start.cast("int"))
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.expr(f"struct(min(first) first, max(last) last, {source} source) span"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )
    return retain(settle(runs_df))


def _compute_fingerprints(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return each selected line's hash, context lines (`around`) and index in them (`before`)."""
    word_count = f"regexp_count(line, r'{NON_SPACE_WORD_PATTERN}')"
    line_struct = rf"struct(number, xxhash64(trim(BOTH ' \t\r' FROM line)) AS hash, {word_count} AS words)"
    non_blank_lines = f"filter(transform({_LINES_SQL}, (line, number) -> {line_struct}), l -> l.hash <> xxhash64(''))"
    width = f"least(size(lines), {window})"
    # Break ties by taking the rightmost minimum, so that the choice depends only on the window.
    hashes = f"slice(lines, start, {window}).hash"
    min_position = (
        f"int(start + {width} - array_position(reverse({hashes}), array_min({hashes})))"
    )
    window_starts = f"sequence(1, size(lines) - {width} + 1)"
    is_long = f"lines[place - 1].words * {window - 1}L >= {min_words}"
    long_line_positions = f"filter(sequence(1, size(lines)), place -> {is_long})"
    positions = f"array_union(transform({window_starts}, start -> {min_position}), {long_line_positions})"
    n_before = f"least(place, {window}) - 1"
    context = f"slice(lines, place - ({n_before}), {n_before} + {window})"
    fingerprint_struct = f"struct(lines[place - 1].hash AS fingerprint, {n_before} AS before, {context} AS around)"
    return (
        # A generator stops the optimizer from re-splitting the text for every use of `lines`.
        texts.selectExpr("doc_id", f"explode_outer(array({non_blank_lines})) AS lines")
        .filter("size(lines) > 0")
        .selectExpr(
            "doc_id",
            f"inline_outer(transform({positions}, place -> {fingerprint_struct}))",
        )
    )


def _expand_to_runs(positions_df: DataFrame, window: int, min_words: int) -> DataFrame:
    """Expand each fingerprint position into all of its candidate runs.

    A candidate is either a full window in which the line has the minimum hash, or a shorter run
    of at least `min_words` words in which it is the longest line.
    """
    lengths = f"sequence(back + 1, least(size(around) - before + back, {window}))"
    is_window_min = f"length = least(size(around), {window}) AND array_min(lines.hash) = fingerprint"
    is_longest_line = (
        f"length < {window} AND around[before].words = array_max(lines.words)"
    )
    word_count = "aggregate(lines.words, 0L, (total, n) -> total + n)"
    return (
        positions_df.selectExpr("*", "explode(sequence(0, before)) AS back")
        .selectExpr("*", f"explode({lengths}) AS length")
        .selectExpr("*", "slice(around, before - back + 1, length) AS lines")
        .filter(
            f"({is_window_min}) OR ({is_longest_line} AND {word_count} >= {min_words})"
        )
        .selectExpr(
            "doc_id",
            "lines.hash AS content",
            "array_min(lines.number) AS first",
            "array_max(lines.number) AS last",
        )
    )
