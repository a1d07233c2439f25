"""Forecasts of daily cash demand per region."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, least, lit, percentile_approx

from ledgerhouse.functions.money import coalesce_zero, total
from ledgerhouse.functions.times import date_range
from ledgerhouse.scratch import checkpoint_to_parquet

# Ridge penalties, in equivalent days of data. Each day of the month has only two or three samples.
WEEKDAY_PENALTY = 0.3
MONTH_DAY_PENALTY = 2.0
TREND_PENALTY = 0.5
# Candidate penalty multipliers. Noisier data favours larger ones, which shrink towards the mean.
PENALTY_STRENGTHS = (0.3, 1, 3, 10, 30, 100, 1000)


def forecast_withdrawals(
    withdrawals: DataFrame,
    train_start: date,
    train_end: date,
    horizon: int,
    outlier_factor: float = 30,
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast the next ``horizon`` days.

    Expects ``region``, ``txn_date`` and ``amount``. Returns each region's daily ``forecast`` and
    ``actual`` total, which is 0 until withdrawals arrive. Regional data is too noisy to estimate
    weekly and payday seasonality, so the model is fitted bank-wide and allocated to regions
    proportionally. Training amounts are capped at ``outlier_factor`` times the median, so that a
    single mistyped amount cannot dominate a region's level.
    """
    txn_date = col("txn_date")
    train_dates = date_range(train_start, train_end)
    forecast_dates = [train_end + timedelta(days=n + 1) for n in range(horizon)]
    withdrawals = checkpoint_to_parquet(
        withdrawals.filter(txn_date.between(train_start, forecast_dates[-1]))
    )
    median = (
        withdrawals.filter(txn_date <= train_end)
        .agg(percentile_approx("amount", 0.5))
        .first()[0]
        or 0
    )
    capped_amount = least(
        col("amount").cast("double"), lit(outlier_factor * float(median))
    )
    daily = checkpoint_to_parquet(
        withdrawals.groupBy("region", "txn_date").agg(
            total().alias("actual"), F.sum(capped_amount).alias("demand")
        )
    )

    training = daily.filter(txn_date <= train_end)
    bank_demand = dict(training.groupBy("txn_date").sum("demand").collect())
    shares = arrays_zip(
        lit(forecast_dates).alias("txn_date"),
        lit(_forecast_demand_shares(bank_demand, train_dates, forecast_dates)).alias(
            "share"
        ),
    )
    return (
        training.groupBy("region")
        .agg(F.sum("demand").alias("level"))
        .select("region", "level", inline(shares))
        .join(daily, ["region", "txn_date"], "left")
        .select(
            "region",
            "txn_date",
            coalesce_zero("actual").alias("actual"),
            (col("level") * col("share")).alias("forecast"),
        )
    )


def _forecast_demand_shares(
    demand: Mapping[date, float],
    train_dates: Sequence[date],
    forecast_dates: Sequence[date],
) -> list[float]:
    """Forecast daily demand as a share of the training total, from weekday, day of month and trend."""

    def build_features(day: date) -> np.ndarray:
        trend = (day - train_dates[0]).days / len(train_dates) - 0.5
        return np.r_[np.eye(7)[day.weekday()], np.eye(31)[day.day - 1], trend]

    observed = np.array([demand.get(day, 0.0) for day in train_dates])
    target = observed / (observed.mean() or 1.0) - 1
    design = np.array([build_features(day) for day in train_dates])
    penalties = np.diag(
        [WEEKDAY_PENALTY] * 7 + [MONTH_DAY_PENALTY] * 31 + [TREND_PENALTY]
    )

    def fit_ridge(strength: float) -> tuple[float, np.ndarray]:
        """Return the leave-one-out mean squared error and the weights for a penalty strength."""
        solver = np.linalg.solve(design.T @ design + strength * penalties, design.T)
        weights = solver @ target
        loo_residuals = (target - design @ weights) / (1 - np.diag(design @ solver))
        return np.square(loo_residuals).mean(), weights

    _, weights = min(map(fit_ridge, PENALTY_STRENGTHS), key=lambda result: result[0])
    return [
        max(0.0, float(1 + build_features(day) @ weights)) / len(train_dates)
        for day in forecast_dates
    ]
