"""Monthly requests per type: lasting changes of their share, and forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.time import month_start


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of the months from ``first`` to ``last``."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(i // 12, i % 12 + 1, 1) for i in numbers]


def _monthly(current: DataFrame) -> tuple[DataFrame, dict[dt.date, int]]:
    """Requests per type and month (a small table, stored), and those per month, which the driver gets."""
    dated = current.where(F.col("created_at").isNotNull())
    counts = dated.groupBy("request_type", month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint()
    return counts, dict(counts.groupBy("month").agg(F.sum("n")).collect())


def _filled(counts: pd.DataFrame, months: list[dt.date]) -> np.ndarray:
    """One type's requests in each of ``months``, 0 where it has none."""
    known = dict(zip(counts["month"], counts["n"]))
    return np.array([known.get(m, 0) for m in months], np.int64)


def steady_runs(k: np.ndarray, n: np.ndarray) -> list[int]:
    """Where the runs start into which the months are best cut, given ``k`` of ``n`` requests in each.

    A run costs its binomial log likelihood, twice and negative, and each further run
    4 ln(months).  Ties go to fewer runs, then to earlier starts.
    """
    size = len(k)
    kept, all_ = np.append(0, np.cumsum(k)), np.append(0, np.cumsum(n))
    # best[j]: cost, number of runs and their starts for the first j months.
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for j in range(1, size + 1):
        a = (kept[j] - kept[:j]).astype(float)
        b = (all_[j] - all_[:j]) - a
        total = np.maximum(a + b, 1)
        fit = -2 * (a * np.log(np.maximum(a, 1) / total) + b * np.log(np.maximum(b, 1) / total))
        chosen = None
        for i in range(j):
            cost, runs, starts = best[i]
            option = (cost + fit[i] + (4 * np.log(size) if i else 0.0), runs + 1, [*starts, i])
            # Costs that differ by rounding alone are equal.
            slack = 1e-9 * (1 + abs(option[0]))
            if chosen is None or option[0] < chosen[0] - slack or (option[0] <= chosen[0] + slack and option[1:] < chosen[1:]):
                chosen = option
        best.append(chosen)
    return best[-1][2]


def category_change_points(current: DataFrame) -> DataFrame:
    """Runs of months in which each type's share of all requests was steady.  Requests without a date are left out."""
    counts, totals = _monthly(current)
    months = months_between(min(totals), max(totals)) if totals else []
    n = np.array([totals.get(m, 0) for m in months], np.int64)

    def cut(one_type: pd.DataFrame) -> pd.DataFrame:
        k = _filled(one_type, months)
        starts = steady_runs(k, n)
        rows = []
        for i, j in zip(starts, [*starts[1:], len(months)]):
            hits, everything = int(k[i:j].sum()), int(n[i:j].sum())
            rows.append((one_type["request_type"].iloc[0], months[i], months[j - 1], hits, hits / everything if everything else None))
        return pd.DataFrame(rows, columns=["request_type", "first_month", "last_month", "n_requests", "share"])

    return counts.groupBy("request_type").applyInPandas(
        cut, "request_type string, first_month date, last_month date, n_requests bigint, share double"
    )


# How fast the level follows new months, and the seasons new years; None for no seasons.
PACES = [(level, season) for season in (None, 0.3) for level in (0.2, 0.1, 0.35, 0.6, 1.0)]


def _smoothed(rates: np.ndarray, first_month: int, level_pace: float, season_pace: float | None) -> np.ndarray:
    """Expected rate of every month, and of the one after the last, from the months before it."""
    level, season, out = rates[0], np.ones(12), [0.0, rates[0]]
    for i in range(1, len(rates)):
        now = (first_month + i) % 12
        level += level_pace * (rates[i] / season[now] - level)
        if season_pace and i == 11 and rates[:12].any():
            # The first year sets the seasons, and later years correct them.
            level = rates[:12].mean()
            season = np.roll(np.clip(rates[:12] / level, 0.2, 5), first_month % 12)
        elif season_pace and i > 11 and level > 0:
            season[now] = np.clip(season[now] + season_pace * (rates[i] / level - season[now]), 0.2, 5)
        out.append(level * season[(now + 1) % 12])
    return np.array(out)


def forecasts(counts: np.ndarray, months: list[dt.date]) -> np.ndarray:
    """Expected requests in each of ``months``, one more than ``counts``, made from earlier counts only.

    Exponential smoothing of requests a day.  Each month uses the pace that did best for the type until then.
    """
    days = np.array([(m.replace(day=28) + dt.timedelta(days=4)).replace(day=1).toordinal() - m.toordinal() for m in months])
    rates = counts / days[:-1]
    tried = np.stack([_smoothed(rates, months[0].month, *pace) for pace in PACES]) * days
    missed = np.cumsum(np.abs(tried[:, 1:-1] - counts[1:]), axis=1)
    so_far = np.concatenate([np.zeros((len(PACES), 2)), missed], axis=1)[:, : len(months)]
    return tried[so_far.argmin(0), np.arange(len(months))]


def monthly_type_forecast(current: DataFrame, past: int = 12) -> DataFrame:
    """Requests per type expected next month, after ``past`` months of forecasts beside the real counts.

    The month of the latest request is taken as incomplete: it is the one to come.
    """
    counts, totals = _monthly(current)
    months = months_between(min(totals), max(totals)) if totals else []

    def expect(one_type: pd.DataFrame) -> pd.DataFrame:
        n = _filled(one_type, months[:-1])
        # A type that first occurs in the incomplete month has no history.
        shown = range(max(1, len(n) - past), len(months)) if n.any() else []
        expected = forecasts(n, months) if shown else []
        rows = [
            (one_type["request_type"].iloc[0], months[i], int(n[i]) if i < len(n) else None, int(n[i - 1]), float(expected[i]))
            for i in shown
        ]
        out = pd.DataFrame(rows, columns=["request_type", "month", "n_requests", "n_previous", "forecast"])
        return out.astype({"n_requests": "Int64"})

    return counts.groupBy("request_type").applyInPandas(
        expect, "request_type string, month date, n_requests bigint, n_previous bigint, forecast double"
    )
