"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

Signals are computed per row and aggregated into quantile sketches per language and source. The
quartiles define Tukey fences, which are joined back to the rows. As a result, long words are not
outliers in German, nor are symbols in a code source.

Null or empty text has no words and fails. A null language or source is treated as a regular group.
Ids are not used, so rows with null or duplicate ids are evaluated independently, and identical rows
get the same result. A value exactly on a fence passes. Extra columns are ignored, and empty input
produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerhouse.llm.quantiles import estimate_quantiles, build_sketches
from ledgerhouse.operators.joins import join_lookup_null_safe
from ledgerhouse.scratch import checkpoint_to_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
NON_LETTER = r"[^\x20\x09-\x0D\p{L}\p{M}]"
REPEAT_WINDOW = 5

GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A SQL ratio of text counts that indicates low quality when unusually high, low or either.

    ``tolerance`` is the minimum distance from a quartile to its fence. It matters when most of a
    group has the same value, such as zero symbols, so that the interquartile range is zero.
    """

    name: str
    ratio: str
    tolerance: float
    high_is_bad: bool = True
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 1.5, low_is_bad=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.1),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.2),
    QualitySignal("capitals", "n_capitals / word_chars", 0.2),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.4),
    QualitySignal("stutter", "n_doubled_words / n_words", 0.12),
    # Herdan's C, which, unlike the type-token ratio, barely decreases with text length.
    QualitySignal(
        "variety",
        "log1p(n_distinct_words) / log1p(n_words)",
        0.15,
        high_is_bad=False,
        low_is_bad=True,
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails outright with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows; such texts are excluded when computing the
    fences. Fences lie ``fence_width`` interquartile ranges beyond the quartiles. Ratios are noisy
    for short texts, so below ``steady_words`` that margin scales with their standard error. A group
    with fewer than ``min_group_docs`` documents falls back to the fences of its language, then to
    those of the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence_width: float = 3.0
    steady_words: int = 50
    min_group_docs: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed`` flag, outlier signal names
    (``outliers``) and ``kept`` flag."""
    evaluated = _apply_quality_rules(docs, struct("doc_id"), rules)
    return evaluated.select("row.doc_id", "counts.*", "base_failed", "outliers", "kept")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return _apply_quality_rules(docs, struct("*"), rules).filter("kept").select("row.*")


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics = checkpoint_to_parquet(_compute_signals(docs, passthrough, rules))
    values = metrics.select(
        *GROUP_COLUMNS, posexplode("signals").alias("signal", "value")
    )
    sketches = checkpoint_to_parquet(
        build_sketches(values, [*GROUP_COLUMNS, "signal"], "value")
    )
    # Checkpointing gives the fences a known size; if small, they are broadcast and no text shuffles.
    fences = checkpoint_to_parquet(_compute_group_quartiles(sketches, rules))
    return (
        metrics.withColumn("group", struct(*GROUP_COLUMNS))
        .join(fences, "group", "left")
        .withColumn("outliers", _outlier_signals(rules))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _compute_signals(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Compute each text's ``counts``, ``base_failed`` and ``signals`` (null if it failed)."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    rows = docs.select(
        passthrough.alias("row"), *GROUP_COLUMNS, coalesce(text, lit("")).alias("text")
    )
    rows = rows.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_non_letters": regexp_count(text, lit(NON_LETTER)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_distinct_words": size(array_distinct(words)),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    counts_df = rows.select(
        "row", *GROUP_COLUMNS, counts_struct.alias("counts")
    ).select("*", "counts.*")

    n_words = col("n_words")
    too_short = n_words < max(rules.min_words, 1)
    failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    signals = when(~failed, array(*(expr(signal.ratio) for signal in rules.signals)))
    return counts_df.select(
        "row",
        *GROUP_COLUMNS,
        "counts",
        failed.alias("base_failed"),
        signals.alias("signals")
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    A linear-time hash check rules out duplicates for most texts. For the rest, the windows
    themselves are sorted so that duplicates are adjacent.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_windows - 1)

    def get_window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def to_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = transform(
            repeated_starts, lambda start, i: start - get(repeated_starts, i - 1)
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    exact_count = _evaluate_once(
        _evaluate_once(
            sort_array(transform(starts, to_window_struct)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact_count)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]


def _compute_group_quartiles(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Map signal indices to quartiles per ``group``; small groups use language or corpus values."""

    def estimate_quartiles(name: str, *keys: str) -> DataFrame:
        estimates = estimate_quantiles(sketches, keys, lower=0.25, upper=0.75)
        return estimates.select(*keys, struct("n", "lower", "upper").alias(name))

    levels = estimate_quartiles("own", *GROUP_COLUMNS, "signal")
    levels = join_lookup_null_safe(
        levels, estimate_quartiles("language", "lang", "signal"), ["lang", "signal"]
    )
    levels = join_lookup_null_safe(
        levels, estimate_quartiles("corpus", "signal"), ["signal"]
    )
    selected_quartiles = (
        when(col("own.n") >= rules.min_group_docs, col("own"))
        .when(col("language.n") >= rules.min_group_docs, col("language"))
        .otherwise(col("corpus"))
    )
    by_signal = map_from_entries(collect_list(struct("signal", selected_quartiles)))
    return levels.groupBy(struct(*GROUP_COLUMNS).alias("group")).agg(
        by_signal.alias("quartiles")
    )


def _outlier_signals(rules: QualityRules) -> Column:
    """Return the names of the signals that fall outside their fences."""
    variance_ratio = try_divide(lit(rules.steady_words), "counts.n_words")
    margin_scale = sqrt(greatest(variance_ratio, lit(1.0)))
    names = []
    for index, signal in enumerate(rules.signals):
        value = col("signals")[index]
        quartiles = col("quartiles")[index]
        lower = quartiles["lower"]
        upper = quartiles["upper"]
        margin = margin_scale * greatest(
            rules.fence_width * (upper - lower), lit(signal.tolerance)
        )
        too_high = (value > upper + margin) & signal.high_is_bad
        too_low = (value < lower - margin) & signal.low_is_bad
        names.append(when(too_high | too_low, signal.name))
    return array_compact(array(*names))
