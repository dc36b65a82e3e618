"""What makes customers stay longer: a hazard model of usage and a comparison of acquisition channels.

Both weigh a cancelling customer against those who could have cancelled at the same age. The rows are summed
by age on the cluster; only those sums reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import month_diff
from churnlens.operators.usage import LAST_OF_MONTH
from churnlens.session import stored

COVARIATES = ("health_score", "relative_slope")
STEPS = 60              # more steps than any fit with a maximum needs
CONVERGED = 1e-9        # in standard deviations of a covariate
FLAT = 1e-9             # curvature lost against the start: the likelihood rises for ever


# ---------------------------------------------------------------- hazard of cancelling next month

def months_at_risk(scored: DataFrame, first_age: int = 3, until: dt.date = dt.date(2025, 5, 1)) -> DataFrame:
    """One row per customer and month that the customer could have cancelled after, with the covariates.

    ``scored`` carries the flag for a month's last row (``score_usage(..., keep_last_flag=True)``).
    ``event`` tells whether the customer cancelled in the following month.
    """
    return _followed_months(scored, first_age, until).dropna(subset=list(COVARIATES))


def _followed_months(scored: DataFrame, first_age: int = 3, until: dt.date = dt.date(2025, 5, 1)) -> DataFrame:
    """``months_at_risk`` with the months in which a covariate is not known."""
    ahead = month_diff(F.col("usage_month"), F.col("churn_date"))
    return scored.where(
        F.col(LAST_OF_MONTH) & (F.col("months_since_signup") >= first_age) & (F.col("usage_month") <= F.lit(until))
        & (F.col("churn_date").isNull() | (ahead > 0))
    ).select("usage_month", F.col("months_since_signup").alias("age"), F.coalesce(ahead == 1, F.lit(False)).alias("event"),
             "health_score", (F.col("logins_slope_3m") / F.col("baseline_logins")).alias("relative_slope"))


def _weighted(names: tuple[str, ...], by) -> Column:
    return sum((F.col(n) * F.lit(float(b)) for n, b in zip(names, by)), F.lit(0.0))


def _likelihood(rows: DataFrame, names: tuple[str, ...], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its gradient and its negated Hessian, in one pass over ``rows``.

    The covariates are centred among peers, so a group's weights never sum to less than its size.
    """
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    score = _weighted(names, at)
    weight = F.exp(score)
    peers = rows.groupBy("age").agg(
        F.count_if("event").alias("d"), F.sum(F.when(F.col("event"), score)).alias("score"), F.sum(weight).alias("w"),
        *[F.sum(F.when(F.col("event"), F.col(n))).alias(f"x{i}") for i, n in enumerate(names)],
        *[F.sum(weight * F.col(n)).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.sum(weight * F.col(names[i]) * F.col(names[j])).alias(f"m{i}_{j}") for i, j in pairs],
    ).where("d > 0")
    sums = peers.agg(
        F.sum(F.col("score") - F.col("d") * F.ln("w")),
        *[F.sum(F.expr(f"x{i} - d * m{i} / w")) for i in range(len(names))],
        *[F.sum(F.expr(f"d * (m{i}_{j} / w - m{i} / w * m{j} / w)")) for i, j in pairs]).first()
    value, *rest = [math.nan if s is None else s for s in sums]
    curvature = np.zeros((len(names), len(names)))
    for (i, j), s in zip(pairs, rest[len(names):]):
        curvature[i, j] = curvature[j, i] = s
    return value, np.array(rest[:len(names)]), curvature


def fit_hazard(rows: DataFrame, names: tuple[str, ...] = COVARIATES) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients that maximise the partial likelihood, and their standard errors, by Newton's method.

    ``rows`` have ``age``, ``event`` and the covariates; rows of one age are each other's peers. None where there
    is no single finite maximum: without events, where a covariate never differs among peers, or where
    events always have the more extreme values.
    """
    means = rows.groupBy("age").agg(*[F.avg(n).alias(f"mean_{n}") for n in names], F.count_if("event").alias("d"))
    # One row per month of age.
    centred = stored(rows.join(F.broadcast(means.where("d > 0")), "age").select(
        "age", "event", *[(F.col(n) - F.col(f"mean_{n}")).alias(n) for n in names]), "peers")
    scale = np.array([s or 0.0 for s in centred.agg(*[F.sqrt(F.avg(F.col(n) ** 2)) for n in names]).first()])
    if not scale.all():
        return None
    unit = centred.select("age", "event", *[(F.col(n) / float(s)).alias(n) for n, s in zip(names, scale)])
    at = np.zeros(len(names))
    value, gradient, curvature = _likelihood(unit, names, at)
    least = FLAT * np.linalg.eigvalsh(curvature)[-1]
    for _ in range(STEPS):
        if not np.linalg.eigvalsh(curvature)[0] > least:
            return None
        step = np.linalg.solve(curvature, gradient)
        while np.abs(step).max() > CONVERGED:
            ahead = _likelihood(unit, names, at + step)
            if ahead[0] >= value - 1e-12 * abs(value) and np.isfinite(ahead[2]).all():
                break
            step = step / 2
        else:
            return at / scale, np.sqrt(np.diag(np.linalg.inv(curvature))) / scale
        at = at + step
        value, gradient, curvature = ahead
    return None


def concordance(rows: DataFrame, score: Column) -> float | None:
    """Share of pairs of an event and a non-event of one age in which the event has the greater score.

    Ties count half. No pairs are built: equal scores are counted together and dealt in ranges, and each range
    adds the non-events of the ranges below it.
    """
    counts = rows.groupBy("age", score.alias("score")).agg(
        F.count_if("event").alias("events"), F.count_if(~F.col("event")).alias("others"))
    ranges = stored(counts.repartitionByRange("age", "score").withColumn("part", F.spark_partition_id()), "scores")
    below = Window.partitionBy("age").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("age", "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    # One row per age and range.
    parts = ranges.groupBy("age", "part").agg(F.sum("others").alias("n"), F.sum("events").alias("e")).select(
        "age", "part", "n", "e", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"))
    won = ranges.withColumn("lower", F.coalesce(F.sum("others").over(within), F.lit(0))) \
        .join(parts.select("age", "part", "before"), ["age", "part"]) \
        .agg(F.sum(F.col("events").cast("double") * (F.col("before") + F.col("lower") + F.col("others") / 2))).first()[0]
    pairs = parts.groupBy("age").agg(F.sum("n").alias("n"), F.sum("e").alias("e")) \
        .agg(F.sum(F.col("n").cast("double") * F.col("e"))).first()[0]
    return won / pairs if pairs else None


def churn_hazard_model(scored: DataFrame, fit_until: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """How health score and login trend together move the risk of cancelling next month, at equal age.

    A Cox model with usage that changes over time is fitted on months up to ``fit_until``; later months test how
    well it ranks customers. All figures are NULL where the likelihood has no single finite maximum.
    """
    # Dropped after storing: Spark would compute the covariates twice, in code too long for the JVM to compile.
    rows = stored(_followed_months(scored), "months-at-risk").dropna(subset=list(COVARIATES))
    fitted = fit_hazard(rows.where(F.col("usage_month") <= F.lit(fit_until)))
    out = [(n, None, None, None) for n in COVARIATES]
    if fitted:
        ranked = concordance(rows.where(F.col("usage_month") > F.lit(fit_until)), _weighted(COVARIATES, fitted[0]))
        out = [(n, float(b), float(e), ranked) for n, b, e in zip(COVARIATES, *fitted)]
    return scored.sparkSession.createDataFrame(
        out, "covariate string, coefficient double, std_error double, concordance double")


# ---------------------------------------------------------------- do channels differ?

def chi_squared_tail(x: float, degrees: int) -> float:
    """Probability that a chi-squared variable with ``degrees`` degrees of freedom exceeds ``x``."""
    half, odd = x / 2, degrees % 2
    if half <= 0:
        return 1.0
    terms = (math.exp((i + odd / 2) * math.log(half) - half - math.lgamma(i + odd / 2 + 1))
             for i in range(degrees // 2))
    return min(1.0, (math.erfc(math.sqrt(half)) if odd else 0.0) + math.fsum(terms))


def log_rank(left: np.ndarray, churned: np.ndarray) -> tuple[np.ndarray, float | None, int, float | None]:
    """Log-rank test of groups: expected cancellations, chi-squared, its degrees of freedom and p-value.

    Both arrays have a row per duration, ascending, and a column per group: customers whose time ends there, and those
    of them who cancelled.
    """
    at_risk = np.cumsum(left[::-1], axis=0)[::-1].astype(float)
    some = churned.sum(axis=1) > 0
    at_risk, d = at_risk[some], churned[some].sum(axis=1).astype(float)
    n = at_risk.sum(axis=1)
    share = at_risk / n[:, None]
    expected = d @ share
    spread = d * (n - d) / np.maximum(n - 1, 1)
    covariance = np.diag(spread @ share) - (share * spread[:, None]).T @ share
    # Scaled to correlations, so that small groups beside huge ones still count.
    size = np.sqrt(np.diag(covariance).clip(0))
    differs = size > 1e-9
    z = (churned.sum(axis=0) - expected)[differs] / size[differs]
    values, vectors = np.linalg.eigh(covariance[np.ix_(differs, differs)] / np.outer(size[differs], size[differs]))
    real = values > 1e-10
    if not real.any():
        return expected, None, 0, None
    chi_square = float(((z @ vectors[:, real]) ** 2 / values[real]).sum())
    return expected, chi_square, int(real.sum()), chi_squared_tail(chi_square, int(real.sum()))


def channel_survival_test(lifecycle: DataFrame) -> DataFrame:
    """Whether acquisition channels differ in how long customers stay, or it is chance: a log-rank test.

    Channels are compared ignoring case; customers without one, or without a lifetime, are left out.
    """
    channel = F.lower("acquisition_channel")
    counts = (lifecycle.where(F.col("signup_date").isNotNull() & (F.col("lifetime_months") >= 0) & (channel != ""))
              .groupBy(channel.alias("channel"), F.col("lifetime_months").alias("duration"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_churned").alias("churned")))
    # One row per channel and month of tenure.
    rows = counts.collect()
    channels = sorted({r.channel for r in rows})
    durations = sorted({r.duration for r in rows})
    column, line = {c: i for i, c in enumerate(channels)}, {d: i for i, d in enumerate(durations)}
    left = np.zeros((len(durations), len(channels)), np.int64)
    churned = np.zeros_like(left)
    for r in rows:
        left[line[r.duration], column[r.channel]] = r.n
        churned[line[r.duration], column[r.channel]] = r.churned
    out = []
    if rows:
        expected, *test = log_rank(left, churned)
        out = [(c, int(n), int(k), float(e), *test)
               for c, n, k, e in zip(channels, left.sum(axis=0), churned.sum(axis=0), expected)]
    return lifecycle.sparkSession.createDataFrame(
        out, "acquisition_channel string, n_customers long, n_churned long, expected_churned double, "
             "chi_square double, degrees_of_freedom long, p_value double")
