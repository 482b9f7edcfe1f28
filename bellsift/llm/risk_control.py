"""Cutoff calibration with a guarantee on the false rejection rate, using only DataFrame functions.

This follows Angelopoulos et al., "Learn then Test" (2021). For each stratum and candidate cutoff, an
exact binomial test checks whether the false rejection rate could exceed the allowed rate, which is
equivalent to a Clopper-Pearson bound. Within a stratum, the tests form a fixed sequence from loose to
strict; across strata, a Bonferroni correction is applied. The guarantee then holds simultaneously for
all cutoffs that pass, so any of them can be selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

from bellsift.runtime.workspace import materialize

# Log-spaced candidates from 0.5x to 16x a rule's nominal limit, eight per doubling.
CUTOFFS = tuple(2 ** (step / 8) for step in range(-8, 33))


@dataclass(frozen=True)
class RiskGuarantee:
    """A guarantee that, with the given `confidence`, no stratum's false rejection rate exceeds `false_rejection`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def calibrate_cutoffs(
    holdout: DataFrame, guarantee: RiskGuarantee, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Return the certified `cutoff` that misclassifies the fewest holdout rows, for each `stratum` that has one.

    `holdout` must have `stratum`, `score` and `is_good`; rows scoring above the cutoff are rejected. Ties
    are broken in favour of the loosest cutoff. The result also includes the supporting counts `n_good`,
    `good_rejected`, `tolerated` (the maximum allowed `good_rejected`) and `bad_kept`.
    """
    cutoffs = sorted(cutoffs)
    n_exceeded = array_size(
        F.filter(lit(cutoffs), lambda cutoff: col("score") > cutoff)
    )
    histogram = materialize(
        holdout.groupBy("stratum", "is_good", n_exceeded.alias("exceeded")).count()
    )
    strata = histogram.groupBy("stratum").agg(
        F.sum(when(col("is_good"), col("count"))).alias("n_good")
    )
    strata = strata.where("n_good > 0")
    significance = (1 - guarantee.confidence) / max(strata.count(), 1)
    limits = with_tolerated_failures(
        strata, "n_good", guarantee.false_rejection, significance
    )

    is_rejected = col("step") < col("exceeded")
    errors = (
        histogram.select("*", posexplode(lit(cutoffs)).alias("step", "cutoff"))
        .groupBy(col("stratum").alias("tested"), "cutoff")
        .agg(
            F.sum(when(col("is_good") & is_rejected, col("count")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(
                when(~col("is_good") & ~is_rejected, col("count")).otherwise(0)
            ).alias("bad_kept"),
        )
    )
    certified = errors.join(limits, col("tested").eqNullSafe(col("stratum"))).where(
        "good_rejected <= tolerated"
    )
    candidate = struct("cutoff", "n_good", "good_rejected", "tolerated", "bad_kept")
    cost = struct(col("good_rejected") + col("bad_kept"), -col("cutoff"))
    return (
        certified.groupBy("stratum")
        .agg(min_by(candidate, cost).alias("choice"))
        .select("stratum", "choice.*")
    )


def with_tolerated_failures(
    samples: DataFrame, trials_col: str, rate: float, significance: float
) -> DataFrame:
    """Add `tolerated`, the largest k with P(Binomial(n, rate) <= k) <= significance, reading n from `trials_col`.

    Input rows must be distinct, and rows with no such k are dropped. Probabilities are computed from the ratios
    of consecutive terms, over all counts with non-negligible mass in double precision: a range of about
    24 standard deviations.
    """
    n, k = col(trials_col), col("failures")
    half_width = 12 * sqrt(n * rate * (1 - rate)) + 40
    counts = sequence(
        greatest(floor(n * rate - half_width), lit(0)),
        least(ceil(n * rate + half_width), n),
    )
    sample_window = Window.partitionBy(*samples.columns)
    cumulative_window = sample_window.orderBy("failures")
    log_ratio = when(k > 0, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(0.0)
    return (
        samples.withColumn("failures", explode(counts))
        .withColumn("log_weight", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "weight", exp(col("log_weight") - F.max("log_weight").over(sample_window))
        )
        .withColumn(
            "p_value",
            F.sum("weight").over(cumulative_window)
            / F.sum("weight").over(sample_window),
        )
        .where(col("p_value") <= significance)
        .groupBy(*samples.columns)
        .agg(F.max("failures").alias("tolerated"))
    )
