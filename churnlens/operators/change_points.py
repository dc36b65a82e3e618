"""Lasting shifts in an account's usage level.

A customer's monthly logins are cut into runs of about constant level. A cut has to pay for itself: the
squared distances from the runs' means, plus a fixed penalty for each run, add up to the least total. Dynamic
programming over the months finds the best cuts of all customers of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 1.0
EQUAL = 1e-9            # totals that differ by no more are equal


def run_starts(series: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Where the runs of each series (a row) begin: a mask of the same shape.

    Of equally good cuts the one with fewer runs wins, then the one whose last run begins earlier, then
    the run before it, and so on.
    """
    rows, length = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    zero = np.zeros((rows, 1))
    sums = np.hstack((zero, np.cumsum(centred, axis=1)))
    squares = np.hstack((zero, np.cumsum(centred ** 2, axis=1)))
    totals, runs = np.zeros((rows, length + 1)), np.zeros((rows, length + 1), int)
    last = np.zeros((rows, length + 1), int)        # where the last run of each beginning starts
    every = np.arange(rows)
    for end in range(1, length + 1):
        size = np.arange(end, 0, -1)
        spread = squares[:, [end]] - squares[:, :end] - (sums[:, [end]] - sums[:, :end]) ** 2 / size
        total = totals[:, :end] + np.maximum(spread, 0) + penalty
        best = total <= total.min(axis=1, keepdims=True) + EQUAL
        start = np.argmin(np.where(best, runs[:, :end], length + 1), axis=1)
        last[:, end] = start
        totals[:, end], runs[:, end] = total[every, start], runs[every, start] + 1
    begins = np.zeros((rows, length), bool)
    end = np.full(rows, length)
    while (end > 0).any():
        end = last[every, end]      # a finished series stays at 0
        begins[every, end] = True
    return begins


def login_change_points(scored: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Months in which a customer's logins changed lastingly, with the mean logins before and after.

    Levels are compared by ln(1 + logins), so that a change counts by its ratio. Of several rows of a month the one
    with the most logins counts. Months without logins data, and those after cancellation, are skipped.
    """
    counted = F.col("monthly_logins").isNotNull() & (F.col("monthly_logins") >= 0) & ~F.col("is_post_churn")
    months = (scored.where(counted).groupBy("customer_id", "usage_month")
              .agg(F.max("monthly_logins").alias("logins")))
    series = months.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("usage_month", "logins"))).alias("series")).select(
        "customer_id", F.col("series.usage_month").alias("months"), F.col("series.logins").alias("logins"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, months, logins = batch.columns
            lengths = np.diff(logins.offsets.to_numpy())
            first = np.concatenate(([0], np.cumsum(lengths)))[:-1]
            values = logins.flatten().to_numpy().astype(np.float64)
            begins = np.zeros(len(values), bool)
            for length in np.unique(lengths):
                places = first[lengths == length][:, None] + np.arange(length)
                begins[places] = run_starts(np.log1p(values[places]), penalty)
            starts = np.flatnonzero(begins)
            means = np.add.reduceat(values, starts) / np.diff(starts, append=len(values)) if len(starts) else values
            owner = np.searchsorted(first, starts, side="right") - 1
            later = np.flatnonzero(starts != first[owner])      # all runs but each customer's first
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner[later])), months.flatten().take(pa.array(starts[later])),
                 pa.array(means[later - 1]), pa.array(means[later])],
                ["customer_id", "change_month", "logins_before", "logins_after"])

    return series.mapInArrow(cut, "customer_id string, change_month date, logins_before double, logins_after double")
