"""Rule-based document quality filtering and host classification.

Rule failures are aggregated by domain. Each rule's failure rate is shrunk toward a beta prior
estimated from all domains, so a few bad pages do not get a small site blocked. Each domain's verdict
is then joined back to its documents. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.llm.tables import pack_columns, skew_safe_left_join, unpack_columns
from platework.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "host",
    "host_verdict",
    "host_failure_rate",
    "host_worst_rule",
)

# Lower and upper bounds on the prior's weight (its effective sample size, in documents).
PRIOR_WEIGHTS = (4.0, 1000.0)

# A host with this many documents gets weight 0.5 when fitting the prior. Even the largest hosts stay below 1.
HALF_VOTE_DOCS = 20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_lengths: tuple[int, int] = (2, 14)
    watch_rate: float = 0.4
    block_rate: float = 0.7

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the metric columns. The first two are the base rules."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        min_length, max_length = self.mean_word_lengths
        line_limit = self.max_duplicate_line_percent * F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_chars,
            "duplicate_lines": 100 * F.col("n_dup_lines") > line_limit,
            "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterised by its mean and effective sample size in documents."""

    mean: float
    weight: float

    @staticmethod
    def moments(n_failed: Column, n_docs: Column) -> Column:
        """Aggregate per-host counts into the weighted sums expected by ``from_moments``."""
        weight = n_docs / (n_docs + HALF_VOTE_DOCS)
        rate = n_failed / n_docs
        terms = (
            weight,
            weight**2,
            weight / n_docs,
            weight**2 / n_docs,
            weight * rate,
            weight * rate**2,
        )
        return F.array(*map(F.sum, terms))

    @classmethod
    def from_moments(cls, sums: Sequence[float | None]) -> "BetaPrior":
        """Fit the prior by matching weighted moments of the beta-binomial distribution (Kleinman, 1973).

        Only variance in excess of sampling noise is attributed to differences between hosts.
        """
        sum_w, sum_w_sq, sum_w_over_n, sum_w_sq_over_n, sum_w_rate, sum_w_rate_sq = sums
        min_weight, max_weight = PRIOR_WEIGHTS
        if not sum_w:
            return cls(0.0, min_weight)
        mean = sum_w_rate / sum_w
        sampling_var = mean * (1 - mean) * (sum_w_over_n - sum_w_sq_over_n / sum_w)
        max_excess_var = mean * (1 - mean) * (sum_w - sum_w_sq / sum_w) - sampling_var
        excess_var = sum_w_rate_sq - sum_w_rate * mean - sampling_var
        weight = (
            max_excess_var / excess_var - 1
            if max_excess_var > 0 and excess_var > 0
            else max_weight
        )
        return cls(mean, min(max(weight, min_weight), max_weight))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.weight) / (n_docs + self.weight)


def apply_host_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with the columns in ``keep`` (all by default) and ``RESULT_COLUMNS``.

    A document that fails a base rule is never marked ``kept``. Of the rest, all are kept for a
    ``trusted`` host, only those that pass every rule for a ``watched`` host, and none for a ``blocked`` host.

    Null or empty text has no words and fails; long text is not truncated. A null or empty value in
    ``source_col`` gives the host "" with the verdict ``unknown``, so only the base rules apply. Duplicate
    rows are all counted and returned. A rate equal to its threshold passes. Empty input gives empty output.
    """
    texts_df = docs.select(
        pack_columns(keep), extract_host(F.col(source_col)).alias("host"), "text"
    )
    metrics_df = materialize(compute_text_metrics(texts_df), "measured")
    failures = thresholds.failures()
    joined_df = skew_safe_left_join(
        metrics_df, classify_hosts(metrics_df, thresholds), "host"
    )
    verdict = F.coalesce("host_verdict", F.lit("unknown"))
    base_failed = failures["too_short"] | failures["repetitive"]
    host_rejected = (verdict == "blocked") | (
        (verdict == "watched") & reduce(or_, failures.values())
    )
    results = {
        "host_verdict": verdict,
        "base_failed": base_failed,
        "kept": ~(base_failed | host_rejected),
    }
    return unpack_columns(joined_df.withColumns(results), RESULT_COLUMNS)


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without user info, port or a leading ``www.``."""
    host_pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return F.regexp_extract(
        F.lower(F.trim(F.coalesce(source, F.lit("")))), host_pattern, 1
    )


def compute_text_metrics(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``METRIC_COLUMNS`` and ``n_lines``, computed per row without a shuffle.

    Each intermediate array is a separate column that the next step references at least twice. Spark then
    evaluates it once, whereas an expression inside a lambda would be re-evaluated for every element.
    """
    other_cols = [name for name in texts_df.columns if name != "text"]
    text = F.coalesce("text", F.lit(""))
    tokenized_df = texts_df.select(
        *other_cols,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts_df = tokenized_df.select(
        *other_cols,
        "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _sorted_windows(F.col("words")).alias("windows"),
    )
    repeats_df = counts_df.withColumn(
        "repeats", _repeated_window_starts(F.col("windows"))
    ).drop("windows")
    metrics_df = repeats_df.withColumn(
        "n_repeat_words", _count_covered_words(F.col("repeats"))
    )
    return metrics_df.select(
        *other_cols,
        *(F.col(name).cast("long") for name in (*METRIC_COLUMNS, "n_lines")),
    )


def classify_hosts(metrics_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return one row per known host with its verdict, smoothed failure rate and most-failed rule."""
    failures = thresholds.failures()
    checks = {**failures, "any_rule": reduce(or_, failures.values())}
    failure_counts = [F.count_if(failed).alias(name) for name, failed in checks.items()]
    with_host_df = metrics_df.filter(F.col("host") != "")
    hosts_df = materialize(
        with_host_df.groupBy("host").agg(F.count("*").alias("n_docs"), *failure_counts),
        "hosts",
    )
    priors = _fit_priors(hosts_df, list(checks))
    rates = {
        name: prior.shrink(F.col(name), F.col("n_docs"))
        for name, prior in priors.items()
    }
    host_rate = rates.pop("any_rule")
    rule_rates = [
        F.struct(rate.alias("rate"), F.lit(name).alias("rule"))
        for name, rate in rates.items()
    ]
    verdict = F.when(host_rate > thresholds.block_rate, "blocked").when(
        host_rate > thresholds.watch_rate, "watched"
    )
    return hosts_df.select(
        "host",
        verdict.otherwise("trusted").alias("host_verdict"),
        host_rate.alias("host_failure_rate"),
        F.when(F.col("any_rule") > 0, F.greatest(*rule_rates)["rule"]).alias(
            "host_worst_rule"
        ),
    )


def _fit_priors(hosts_df: DataFrame, rules: list[str]) -> dict[str, BetaPrior]:
    sums = hosts_df.agg(
        *(BetaPrior.moments(F.col(rule), F.col("n_docs")).alias(rule) for rule in rules)
    ).first()
    return {rule: BetaPrior.from_moments(sums[rule]) for rule in rules}


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their ``start`` positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [
        F.slice(words, shift, n_trigrams).alias(f"word{shift}") for shift in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    return F.sort_array(F.arrays_zip(*shifted_words, starts.alias("start")))


def _repeated_window_starts(trigrams: Column) -> Column:
    """Return the sorted start positions of adjacent duplicate trigrams. A position may appear twice."""

    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = trigrams[index + 1]
        matches = [
            current[field] == following[field] for field in ("word3", "word2", "word1")
        ]
        return matches[0] & matches[1] & matches[2]

    def get_pair_starts(index: Column) -> Column:
        return F.array(trigrams[index]["start"], trigrams[index + 1]["start"])

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 2), equals_next
    )
    starts = F.sort_array(F.flatten(F.transform(duplicate_indices, get_pair_starts)))
    return F.when(F.size(trigrams) > 1, starts).otherwise(F.array())


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at ``starts``, counting overlapping words once."""
    increments = F.transform(
        starts, lambda start, index: F.least(F.get(starts, index + 1) - start, F.lit(3))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
