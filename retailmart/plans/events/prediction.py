"""Predictions from the event log: session purchase propensity and event volume forecasts."""

from datetime import date, datetime
from math import exp, log
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import MINUTE, instant, seconds_between
from retailmart.operators.classification import fit_logistic_regression
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.workspace import materialize

# Event types that are predictive of a purchase when they occur early in a session.
FEATURE_EVENT_TYPES = (
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "checkout",
    "signup",
    "login",
    "help_request",
    "error",
)

_DAYS_PER_WEEK = 7

# Limit on week-over-week traffic growth or decline; faster changes are not expected to last.
_SUSTAINED_GROWTH_FACTOR = 1.1

# Weight of a historical day relative to the day one week later.
_WEEKLY_DECAY = 0.7


def predict_purchase_propensity(
    events: DataFrame, train_cutoff: datetime, window_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Predict the purchase ``probability`` of sessions starting at or after ``train_cutoff``.

    A logistic regression is trained on earlier sessions, with features from each session's first
    ``window_seconds``. Sessions that purchase within that window are excluded, as their outcome is
    already known.
    """
    sessions = materialize(_build_early_session_features(events, window_seconds))
    features = [
        F.log1p("opening_events"),
        F.col("active_seconds") / window_seconds,
        *(F.log1p(name) for name in FEATURE_EVENT_TYPES),
    ]
    is_train = F.col("started_at") < instant(train_cutoff)
    probability = fit_logistic_regression(
        sessions.filter(is_train), features, "purchased"
    )
    return sessions.filter(~is_train).select(
        "session_id", "purchased", probability.alias("probability")
    )


def forecast_volume(events: DataFrame, start_date: date) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts per known type for a week from ``start_date``.

    A forecast is the type's level (its ratio to traffic) times the expected site traffic. Both are
    estimated from all earlier days, weighted by recency. The level is a weighted median, so it is
    robust to a day of data loss. Traffic is the count of each day's most frequent type, so it is
    robust to error spikes.
    """
    day = F.col("day")
    counts = materialize(
        filter_not_null(events, "event_date", "event_type")
        .groupBy("event_type", F.datediff("event_date", F.lit(start_date)).alias("day"))
        .count()
        .filter(day < _DAYS_PER_WEEK)
    )
    history = counts.filter(day < 0)
    daily_traffic = history.groupBy("day").agg(F.max("count").alias("traffic"))
    traffic_by_day = dict(daily_traffic.collect())
    latest_day = max(traffic_by_day, default=0)

    # Each window partition has one row per day. Days without the type count as zeros and rank last.
    share = F.col("count") / F.col("traffic")
    share_window = Window.partitionBy("event_type").orderBy(share.desc())
    cumulative_weight = F.sum(
        _WEEKLY_DECAY ** ((latest_day - day) / _DAYS_PER_WEEK)
    ).over(share_window)
    half_weight = sum(_compute_recency_weights(list(traffic_by_day))) / 2
    levels = (
        lookup(history, daily_traffic, "day")
        .withColumn(
            "level", F.when(cumulative_weight >= half_weight, share).otherwise(0.0)
        )
        .groupBy("event_type")
        .agg(F.max("level").alias("level"))
    )
    return (
        levels.select(
            "*",
            F.posexplode(F.lit(_forecast_traffic(traffic_by_day))).alias(
                "day", "traffic"
            ),
        )
        .join(counts, ["event_type", "day"], "left")
        .select(
            "event_type",
            F.date_add(F.lit(start_date), day).alias("event_date"),
            F.coalesce("count", F.lit(0)).alias("actual"),
            (F.col("level") * F.col("traffic")).alias("forecast"),
        )
    )


def _forecast_traffic(traffic_by_day: dict[int, int]) -> list[float]:
    """Forecast days 0 to 6, each as the trend-adjusted weighted mean of the same weekday."""
    growth = 1.0
    if paired_days := [
        day for day in traffic_by_day if day - _DAYS_PER_WEEK in traffic_by_day
    ]:
        log_ratios = [
            log(traffic_by_day[day] / traffic_by_day[day - _DAYS_PER_WEEK])
            for day in paired_days
        ]
        growth = exp(fmean(log_ratios, _compute_recency_weights(paired_days)))
        growth = min(
            max(growth, 1 / _SUSTAINED_GROWTH_FACTOR), _SUSTAINED_GROWTH_FACTOR
        )
    forecast = [0.0] * _DAYS_PER_WEEK
    for weekday in range(_DAYS_PER_WEEK):
        if same_weekdays := [
            day for day in traffic_by_day if day % _DAYS_PER_WEEK == weekday
        ]:
            trend_weights = zip(
                same_weekdays,
                _compute_recency_weights(same_weekdays, _WEEKLY_DECAY * growth),
            )
            forecast[weekday] = (
                growth
                * sum(traffic_by_day[d] * w for d, w in trend_weights)
                / sum(_compute_recency_weights(same_weekdays))
            )
    return forecast


def _compute_recency_weights(
    days: list[int], weekly_decay: float = _WEEKLY_DECAY
) -> list[float]:
    """Return weights that start at 1 for the latest day and decay by ``weekly_decay`` per week."""
    latest_day = max(days, default=0)
    return [weekly_decay ** ((latest_day - day) / _DAYS_PER_WEEK) for day in days]


def _build_early_session_features(events: DataFrame, window_seconds: int) -> DataFrame:
    valid_events = filter_not_null(events, "session_id", "event_ts")
    session_starts = valid_events.groupBy("session_id").agg(
        F.min("event_ts").alias("started_at")
    )
    elapsed = seconds_between("started_at", "event_ts")
    is_early = elapsed <= window_seconds
    event_type = F.col("event_type")
    return (
        lookup(valid_events, session_starts, "session_id")
        .groupBy("session_id", "started_at")
        .agg(
            (F.count_if(event_type == "purchase") > 0).alias("purchased"),
            F.count_if(is_early).alias("opening_events"),
            F.max(F.when(is_early, elapsed)).alias("active_seconds"),
            *(
                F.count_if(is_early & (event_type == name)).alias(name)
                for name in (*FEATURE_EVENT_TYPES, "purchase")
            ),
        )
        .filter(F.col("purchase") == 0)
    )
