"""Resample a corpus to target weights using soft domain membership and only DataFrame functions.

A naive Bayes classifier trained on a labelled table gives each document a posterior over domains.
Projected gradient descent then fits a sampling rate per document so that the expected token count
of every domain, and of every source if source weights are given, matches its target in the least
squares sense. Stochastic rounding converts each rate to a number of copies.

Tokens are delimited by ASCII whitespace. A null or empty text has no tokens, and its posterior is
the prior. Rows with a null id are dropped. Rows with the same id and source are treated as one
document and share its copy count. Empty input produces empty output.
"""

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode_outer,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from grantlake.llm.key_filter import split_by_key
from grantlake.llm.labelled import sample_labelled_texts
from grantlake.operators.joins import lookup_join
from grantlake.operators.partitioning import deterministic_rand
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.scratch import materialize

# The broadcast model has at most one row per word bucket and one column per domain.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64
SMOOTHING = 0.1

POSTERIOR_DIGITS = 6

# Targets count as met if the relative token error is at most this multiple of the tolerance.
MET_WITHIN = 10

type Weights = Mapping[str | None, float]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes classifier on hashed words."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = 5_000
    ) -> Self:
        """Train on at most ``max_rows`` documents, using ``label`` in ``labels`` as the domain.

        If there are no labelled documents, every document is assigned to the domain "unknown".
        """
        string_labels = labels.select("doc_id", col("label").cast("string"))
        sample = sample_labelled_texts(documents, string_labels, max_rows)
        doc_counts = dict(sorted(sample.groupBy("label").count().collect())) or {
            "unknown": 1
        }
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(
                f"{len(doc_counts)} domains are more than the {MAX_DOMAINS} supported"
            )
        count_exprs = [count_if(col("label") == domain) for domain in doc_counts]
        words = _explode_word_buckets(sample, "label").dropna()
        counts = materialize(
            words.groupBy("bucket").agg(array(*count_exprs).alias("counts"))
        )
        totals = counts.agg(
            *(F.sum(col("counts")[i]) for i in range(len(doc_counts)))
        ).first()
        log_probs = [
            F.log(
                (col("counts")[i] + SMOOTHING)
                / ((total or 0) + SMOOTHING * WORD_BUCKETS)
            )
            for i, total in enumerate(totals)
        ]
        log_likelihoods = counts.select("bucket", array(*log_probs).alias("logs"))
        return cls(
            list(doc_counts),
            [math.log(n) for n in doc_counts.values()],
            log_likelihoods,
        )

    def memberships(self, documents: DataFrame) -> "Memberships":
        """Compute each document's posterior over domains from its full text.

        The log-likelihood of n words is divided by sqrt(n). Words are not independent, and a
        document spanning two domains would otherwise be assigned to one with certainty.
        """
        domain_ids = range(len(self.domains))
        words = _explode_word_buckets(
            documents.filter(col("doc_id").isNotNull()), "doc_id", "source"
        )
        log_likelihoods = [
            coalesce(F.sum(col("logs")[i]), lit(0.0)) for i in domain_ids
        ]
        damping = sqrt(greatest(F.count("bucket"), lit(1)))
        logits = array(
            *(self.log_priors[i] + log_likelihoods[i] / damping for i in domain_ids)
        )
        exp_logits = [exp(col("logits")[i] - array_max("logits")) for i in domain_ids]
        posterior = [
            F.round(value / col("total"), POSTERIOR_DIGITS) for value in exp_logits
        ]
        memberships_df = (
            words.join(broadcast(self.log_likelihoods), "bucket", "left")
            .groupBy("doc_id", "source")
            .agg(F.count("bucket").alias("n_tokens"), logits.alias("logits"))
            .withColumn("total", sum(exp_logits))
            .select(
                "doc_id", "source", "n_tokens", array(*posterior).alias("posterior")
            )
        )
        return Memberships(self.domains, materialize(memberships_df))


@dataclass(frozen=True)
class Memberships:
    """Per-document ``source``, ``n_tokens`` and ``posterior`` (ordered like ``domains``)."""

    domains: list[str]
    rows: DataFrame

    def domain_tokens(self) -> dict[str, float]:
        """Return the expected token count of each domain before mixing."""
        totals = self.rows.agg(
            *_sum_tokens_by_domain(col("n_tokens"), len(self.domains))
        ).first()
        return {domain: total or 0.0 for domain, total in zip(self.domains, totals)}

    def source_weights(self, exponent: float) -> DataFrame:
        """Return a ``weight`` of ``tokens ** exponent`` for each ``source``, including null."""
        by_source = self.rows.filter(col("n_tokens") > 0).groupBy("source")
        return by_source.agg(F.pow(F.sum("n_tokens"), exponent).alias("weight"))

    def fit_rates(
        self,
        domain_weights: Weights,
        source_weights: DataFrame | Weights | None = None,
        size: float | None = 1.0,
        max_rate: float = 4.0,
        tolerance: float = 1e-3,
    ) -> DataFrame:
        """Add each document's sampling ``rate``, from 0 to ``max_rate``, and number of ``copies``.

        The target token count is ``size`` times that of the input. Weights are relative and default
        to 0. Source weights are either a DataFrame as returned by `source_weights`, or a mapping
        whose None key covers all unlisted sources. Each iteration aggregates the expected token
        counts in Spark, until none changes by more than ``tolerance`` relative to its input count.
        Infeasible targets are approximated as closely as possible, and a warning is logged.

        If ``size`` is None, use the largest size that is feasible with rates up to ``max_rate``.
        """
        slot, slot_weights = self._slots(source_weights)
        keyed_df = self.rows.withColumn("slot", slot)
        targets = _MixTargets.of(
            keyed_df, _normalize_weights(domain_weights, self.domains), slot_weights
        )
        if size is None:
            fit = targets.largest_mix(max_rate, tolerance)
        else:
            fit = targets.approach(size, max_rate, tolerance)
        if fit.missed > MET_WITHIN * tolerance:
            log.warning("The mix misses its targets by %.1f%%", 100 * fit.missed)

        posterior = map_from_arrays(_array_literal(self.domains, "string"), "posterior")
        round_up = deterministic_rand("mixing", "doc_id") < col("rate") % 1
        return (
            fit.with_rate(keyed_df, spread_by="doc_id")
            .select(*self.rows.columns, "rate")
            .withColumns(
                {"posterior": posterior, "copies": floor("rate") + round_up.cast("int")}
            )
        )

    def _slots(self, weights: DataFrame | Weights | None) -> tuple[Column, DataFrame]:
        """Return the non-null join key (slot) for source targets, and the weight of each slot."""
        source_key = slot = coalesce(
            concat(lit("="), col("source").cast("string")), lit("")
        )
        if not isinstance(weights, DataFrame):
            weight_map = weights or {None: 1}
            source_names = _array_literal(
                [name for name in weight_map if name is not None], "string"
            )
            slot = when(
                array_contains(source_names, col("source")), source_key
            ).otherwise("")
            weights = create_local_dataframe(
                self.rows.sparkSession,
                weight_map.items(),
                "source string, weight double",
            )
        return slot, weights.groupBy(source_key.alias("slot")).agg(
            F.sum("weight").alias("weight")
        )


@dataclass(frozen=True)
class _FitState:
    """Gradient descent state: per-domain ``steps``, with the per-slot ``steps`` in ``sources``.

    ``missed`` is the total absolute error as a fraction of the target token counts.
    """

    start: float
    max_rate: float
    steps: list[list[float]]
    sources: DataFrame
    missed: float = math.inf

    def with_rate(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add ``rate`` by applying the gradient steps, clipping to the allowed range after each."""

        def combine_steps(domain_step: Column, source_step: Column) -> Column:
            domain_ids = range(len(self.steps[0]))
            return (
                sum(col("posterior")[i] * domain_step[i] for i in domain_ids)
                + source_step
            )

        def apply_step(rate: Column, step: Column) -> Column:
            return least(greatest(rate - step, lit(0.0)), lit(float(self.max_rate)))

        steps = zip_with(
            _array_literal(self.steps, "array<double>"), "steps", combine_steps
        )
        joined = lookup_join(
            df, self.sources.select("slot", "steps"), "slot", spread_by=[spread_by]
        )
        return joined.withColumn(
            "rate", aggregate(steps, lit(float(self.start)), apply_step)
        )


@dataclass(frozen=True)
class _MixTargets:
    """Available tokens (``supply``) and target shares per domain, and per slot in ``sources``.

    ``profiles`` holds the token count ``n`` per slot and posterior. Per-source rows are never
    collected to the driver.
    """

    supply: list[float]
    shares: list[float]
    sources: DataFrame
    profiles: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, domain_shares: list[float], slot_weights: DataFrame
    ) -> Self:
        """Build the targets from domain shares and slot weights."""
        min_weight, total_weight = slot_weights.agg(
            F.min("weight"), F.sum("weight")
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("weights must not be negative")
        profiles = materialize(
            df.groupBy("slot", "posterior").agg(F.sum("n_tokens").alias("n"))
        )
        share = coalesce("weight", lit(0.0)) / (total_weight or 1)
        sources = _sum_tokens_by_slot(profiles, len(domain_shares)).join(
            slot_weights, "slot", "full"
        )
        sources, supply = _materialize_with_metrics(
            sources.withColumns({"supply": coalesce("tokens", lit(0)), "share": share}),
            *(F.sum(col("by_domain")[i]) for i in range(len(domain_shares))),
        )
        return cls(
            supply, domain_shares, sources.select("slot", "supply", "share"), profiles
        )

    def largest_mix(self, max_rate: float, tolerance: float) -> _FitState:
        """Fit the largest mix whose error is close to the lowest achievable at any size.

        Domain and source targets constrain the same documents, so the feasible size may be smaller
        than their token counts suggest. In that case it is found by bisection.
        """
        max_error = MET_WITHIN * tolerance

        def fit_at_size(size: float, rate_cap: float = max_rate) -> _FitState:
            return self.approach(size, rate_cap, tolerance * min(size, 1))

        if (uniform_fit := self._unmixed(max_rate)).missed <= max_error:
            return uniform_fit
        high = max_rate * self._supplied_size(max_error / 2)
        if (fit := fit_at_size(high)).missed <= max_error:
            return fit
        # Uncapped rates give the lowest error at any size. Scaling them down gives a feasible size.
        uncapped_fit = fit_at_size(high, math.inf)
        if fit.missed <= uncapped_fit.missed + max_error:
            return fit
        rates = uncapped_fit.with_rate(self.profiles.filter(col("n") > 0), "posterior")
        low = high * min(max_rate / rates.agg(F.max("rate")).first()[0], 1)
        best_fit = None
        while high - low > max_error * high:
            mid = (low + high) / 2
            if (fit := fit_at_size(mid)).missed <= uncapped_fit.missed + max_error:
                low, best_fit = mid, fit
            else:
                high = mid
        return best_fit or fit_at_size(low)

    def _unmixed(self, rate: float) -> _FitState:
        """Return the fit that gives every document the same sampling rate."""
        total_tokens = sum(self.supply)
        source_error = F.abs(col("supply") - col("share") * total_tokens)
        total_error = self.sources.agg(F.sum(source_error)).first()[0] or 0.0
        total_error += sum(
            abs(n - share * total_tokens) for n, share in zip(self.supply, self.shares)
        )
        sources = self.sources.withColumn("steps", _array_literal([0.0], "double"))
        return _FitState(
            rate,
            rate,
            [[0.0] * len(self.shares)],
            sources,
            total_error / (2 * total_tokens or 1),
        )

    def _supplied_size(self, slack: float) -> float:
        """Return the largest size at which each domain and source has enough tokens for its target.

        The scarcest ones, up to a combined share ``slack`` of the mix, may fall short even if fully
        included. Otherwise a single outlier document could shrink the entire corpus.
        """
        total_tokens = sum(self.supply)
        max_size = try_divide("supply", col("share") * total_tokens)
        active_sources = self.sources.filter((col("supply") > 0) & (col("share") > 0))
        # Group sizes into 1% bins to collect one row per bin, regardless of the number of sources.
        size_bins = active_sources.groupBy(floor(100 * F.log(max_size))).agg(
            F.min(max_size), F.sum("share")
        )
        limits = [
            (n / (share * total_tokens), share)
            for n, share in zip(self.supply, self.shares)
            if n and share
        ]
        limits += [(limit, share) for _, limit, share in size_bins.collect()]
        for limit, share in sorted(limits):
            if (slack := slack - share) < 0:
                return min(limit, 1.0)
        return 1.0

    def approach(self, size: float, max_rate: float, tolerance: float) -> _FitState:
        """Run projected gradient descent until the expected token counts converge.

        Stops when no domain or source changes by more than ``tolerance`` of its available tokens.
        """
        total_tokens = size * sum(self.supply)
        n_domains = len(self.shares)
        targets = [share * total_tokens for share in self.shares]
        residual = col("tokens") - col("share") * total_tokens

        def normalize(tokens: Column) -> Column:
            return coalesce(try_divide(tokens, "supply"), lit(0.0))

        initial_rate = min(size, max_rate)
        steps = []
        max_delta = math.inf
        domain_tokens = [initial_rate * tokens for tokens in self.supply]
        sources = self.sources.withColumns(
            {
                "tokens": col("supply") * initial_rate,
                "steps": _array_literal([], "double"),
            }
        )
        # Errors are normalized by the available tokens. This bounds the curvature at 1 for the
        # domains and 1 for the sources, so a step size of 2/3 converges.
        while max_delta > tolerance:
            steps.append(
                [
                    2 / 3 * error
                    for error in _relative_differences(
                        domain_tokens, targets, self.supply
                    )
                ]
            )
            sources = sources.withColumn(
                "steps", array_append("steps", 2 / 3 * normalize(residual))
            )
            rates = _FitState(initial_rate, max_rate, steps, sources).with_rate(
                self.profiles, "posterior"
            )
            slot_totals = _sum_tokens_by_slot(
                rates.withColumn("n", col("n") * col("rate")), n_domains
            )
            prev_sources = sources.selectExpr(
                "slot", "supply", "share", "steps", "tokens AS earlier"
            )
            prev_tokens = domain_tokens
            sources, (max_delta, total_error, *domain_tokens) = (
                _materialize_with_metrics(
                    prev_sources.join(slot_totals, "slot", "left").fillna(
                        0.0, "tokens"
                    ),
                    F.max(F.abs(normalize(col("tokens") - col("earlier")))),
                    F.sum(F.abs(residual)),
                    *(F.sum(col("by_domain")[i]) for i in range(n_domains)),
                )
            )
            max_delta = max(
                max_delta,
                *map(
                    abs, _relative_differences(domain_tokens, prev_tokens, self.supply)
                ),
            )
        total_error += sum(
            abs(actual - target) for actual, target in zip(domain_tokens, targets)
        )
        return _FitState(
            initial_rate,
            max_rate,
            steps,
            sources,
            total_error / (total_tokens + sum(targets) or 1),
        )


def temperature_weights(
    token_counts: Weights, exponent: float
) -> dict[str | None, float]:
    """Compute temperature sampling weights: proportional at exponent 1, uniform at exponent 0."""
    return {name: count**exponent for name, count in token_counts.items() if count > 0}


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times (see `Memberships.fit_rates`), preserving all columns."""
    copy_counts = materialize(
        rates.filter(col("copies") != 1).select("doc_id", "source", "copies")
    )
    valid_df = documents.filter(col("doc_id").isNotNull())
    unchanged_df, candidates_df = split_by_key(
        valid_df, col("doc_id"), copy_counts.select("doc_id")
    )
    nested_df = candidates_df.select(struct("*").alias("row"))
    join_condition = F.expr("row.doc_id = doc_id AND row.source <=> source")
    copies = array_repeat("row", coalesce("copies", lit(1)).cast("int"))
    return unchanged_df.union(
        nested_df.join(copy_counts, join_condition, "left").select(inline(copies))
    )


def _explode_word_buckets(df: DataFrame, *columns: str) -> DataFrame:
    """Explode texts into one hash ``bucket`` row per word; texts without words get a null one."""
    words = df.select(*columns, explode_outer(split("text", r"\s")).alias("word"))
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(WORD_BUCKETS)))
    return words.select(*columns, bucket.alias("bucket"))


def _sum_tokens_by_domain(tokens: Column, n_domains: int) -> list[Column]:
    return [F.sum(tokens * col("posterior")[i]) for i in range(n_domains)]


def _sum_tokens_by_slot(profiles: DataFrame, n_domains: int) -> DataFrame:
    by_domain = array(*_sum_tokens_by_domain(col("n"), n_domains))
    return profiles.groupBy("slot").agg(
        F.sum("n").alias("tokens"), by_domain.alias("by_domain")
    )


def _materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[float]]:
    """Materialize ``df`` and compute ``metrics`` in the same pass; each is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(f"_{i}") for i, expr in enumerate(metrics))
        )
    )
    values = observation.get
    return materialized_df, [values[f"_{i}"] or 0.0 for i in range(len(metrics))]


def _normalize_weights(weights: Weights, names: list[str | None]) -> list[float]:
    if any(weight < 0 or name not in names for name, weight in weights.items()):
        raise ValueError(f"weights must not be negative, and must be for {names}")
    return [weights.get(name, 0) / (sum(weights.values()) or 1) for name in names]


def _relative_differences(
    values: list[float], baselines: list[float], scales: list[float]
) -> list[float]:
    return [
        (a - b) / scale if scale else 0.0
        for a, b, scale in zip(values, baselines, scales)
    ]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
