"""Forecasts for new ads from their first days."""

from __future__ import annotations

import datetime
import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield.functions.columns import MICROS_PER_DAY, clamp_count, epoch_micros, ratio, utc_month
from adyield.operators import models, outlook, quality
from adyield.operators.rollup import AD_KEY, kept_cpa_events
from adyield.runtime import fresh_folder, shared_root
from adyield.sources.tables import read_table

log = logging.getLogger(__name__)

CUTOFF = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
CALIBRATE_FROM = datetime.datetime(2025, 10, 1, tzinfo=datetime.timezone.utc)
FEATURES = ("visits_7d", "applications_7d")
SHARES = 16


def first_days(events: DataFrame) -> DataFrame:
    """Per ad: ``started`` and ``latest`` (first and last event time), and what its
    first 7 and 30 days brought: ``visits_7d, applications_7d, applications_30d``.

    The events of an ad are dealt over ``SHARES`` join keys, so an ad with a
    large part of the log is not left to one task. A day is 24 hours.
    """
    kept = kept_cpa_events(events).where(F.col("clientid").isNotNull() & F.col("timestamp").isNotNull())
    kept = kept.select(
        *AD_KEY, "timestamp", F.pmod(F.xxhash64("event_id"), F.lit(SHARES)).alias("share"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("visitspaid", "applicationspaid")),
    )
    spans = kept.groupBy(*AD_KEY).agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("latest"))
    dealt = spans.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")))
    age = epoch_micros("timestamp") - epoch_micros("started")

    def within(days: int, column: str) -> F.Column:
        return F.sum(F.when(age < days * MICROS_PER_DAY, F.col(column)).otherwise(0))

    return kept.join(dealt, [*AD_KEY, "share"]).groupBy(*AD_KEY).agg(
        F.min("started").alias("started"),
        F.max("latest").alias("latest"),
        within(7, "visitspaid").alias("visits_7d"),
        within(7, "applicationspaid").alias("applications_7d"),
        within(30, "applicationspaid").alias("applications_30d"),
    )


def learnt_forecast(known: DataFrame) -> Column:
    """Applications of an ad's first 30 days by least squares on its first 7, learnt
    from the ads in ``known``; NULL if there are none."""
    if known.isEmpty():
        return F.lit(None).cast("double")
    model = models.least_squares("applications_30d").fit(models.assemble(known, FEATURES))
    return models.linear_prediction(model.intercept, models.coefficient_map(model, FEATURES))


def early_ad_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Paid applications of each new ad over its first 30 days, forecast from its first 7.

    The model learns only from ads whose 30 days were over at ``cutoff``; ads
    that started since then and are 7 days old get a forecast, NULL if there
    was no ad to learn from. ``applications_30d`` is NULL while the days still run.
    """
    shared_root(spark)
    ads = first_days(quality.deduplicated_events(read_table(spark, tables_dir, "ad_events"))).checkpoint()
    started, limit = epoch_micros("started"), F.lit(int(cutoff.timestamp()) * 1_000_000)
    raw = learnt_forecast(ads.where(started + 30 * MICROS_PER_DAY <= limit))
    end = F.lit(ads.agg(F.max(epoch_micros("latest"))).first()[0]).cast("bigint")
    new = ads.where((started >= limit) & (started + 7 * MICROS_PER_DAY <= end))
    return new.select(
        *AD_KEY, "started", *FEATURES,
        F.when(started + 30 * MICROS_PER_DAY <= end, F.col("applications_30d")).alias("applications_30d"),
        raw.alias("raw_forecast"),
        clamp_count(raw).alias("forecast"),
    )


def nth_smallest(df: DataFrame, column: str, n: int) -> float:
    """The ``n``-th smallest value, counted from 1, by a distributed sort: only the
    size of each sorted part and the value itself reach the driver."""
    shared_root(df.sparkSession)
    parts = df.select(column).orderBy(column).withColumn("part", F.spark_partition_id()).checkpoint()
    before = 0
    for part, size in sorted(map(tuple, parts.groupBy("part").count().collect())):
        if before + size >= n:
            place = F.row_number().over(Window.partitionBy("part").orderBy(column))
            return parts.where(F.col("part") == part).withColumn("place", place).where(F.col("place") == n - before).first()[column]
        before += size
    raise ValueError(f"there are only {before} values")


def forecast_intervals(
    spark: SparkSession, tables_dir: str, calibrate_from: datetime.datetime = CALIBRATE_FROM,
    cutoff: datetime.datetime = CUTOFF, share: float = 0.9,
) -> DataFrame:
    """A range for each new ad's applications over 30 days that should hold ``share`` of them.

    The forecast learns from ads whose 30 days were over at ``calibrate_from``. Ads
    that started later and were over at ``cutoff`` show how far such forecasts
    are off, as multiples of the square root of the forecast (at least 1); the range is as
    wide as ``share`` of them needed (split conformal prediction). It is NULL if
    they are too few. ``covered`` says whether it held, where the outcome is known;
    the share of ads covered is logged.
    """
    shared_root(spark)
    ads = first_days(quality.deduplicated_events(read_table(spark, tables_dir, "ad_events"))).checkpoint()
    started = epoch_micros("started")
    over = started + 30 * MICROS_PER_DAY
    first, last = (F.lit(int(t.timestamp()) * 1_000_000) for t in (calibrate_from, cutoff))
    forecast = learnt_forecast(ads.where(over <= first))
    ads = ads.withColumn("forecast", forecast).withColumn("scale", F.sqrt(F.greatest("forecast", F.lit(1.0))))
    misses = ads.where((started >= first) & (over <= last) & F.col("forecast").isNotNull()).select(
        (F.abs(F.col("applications_30d") - F.col("forecast")) / F.col("scale")).alias("miss")
    )
    count = misses.count()
    needed = math.ceil(round(share * (count + 1), 9))
    radius = F.lit(nth_smallest(misses, "miss", needed) if needed <= count else None).cast("double")
    end = F.lit(ads.agg(F.max(epoch_micros("latest"))).first()[0]).cast("bigint")
    new = ads.where((started >= last) & (started + 7 * MICROS_PER_DAY <= end))
    low, high = F.col("forecast") - radius * F.col("scale"), F.col("forecast") + radius * F.col("scale")
    ranges = new.select(
        *AD_KEY, "forecast",
        *(F.when(bound.isNotNull(), F.greatest(bound, F.lit(0.0))).alias(name) for bound, name in ((low, "low"), (high, "high"))),
        F.when(over <= end, F.col("applications_30d")).alias("applications_30d"),
    )
    out = ranges.withColumn("covered", F.col("applications_30d").between(F.col("low"), F.col("high"))).checkpoint()
    log.info("share of known outcomes inside their range: %s", covered_share(out))
    return out


def covered_share(intervals: DataFrame) -> float | None:
    """Of the ads with a range and a known outcome, the share whose outcome lies inside."""
    return intervals.agg(F.avg(F.col("covered").cast("int"))).first()[0]


def training_snapshots(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weekly training rows free of hindsight, written as a Parquet table to
    ``output_dir`` or a fresh folder and returned as read from it."""
    target = output_dir or fresh_folder(spark, "training_snapshots")
    rows = outlook.training_snapshots(read_table(spark, tables_dir, "ad_events"))
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


BACKTEST_FEATURES = ("visits_7d", "applications_7d", "age")


def retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retraining replayed over the log's history.

    For each month (UTC), least squares learns from snapshots whose following week was
    over when the month began, and forecasts the week after each of the month's
    snapshots. ``naive`` is the forecast that the last week repeats itself. Months whose
    training rows don't determine the model are left out.
    """
    rows = training_snapshots(spark, tables_dir).where(F.col("next_applications").isNotNull())
    return backtest(rows)


def backtest(rows: DataFrame) -> DataFrame:
    """``retraining_backtest`` of given snapshots.

    The products that least squares needs are summed up by the month from which
    rows can be learnt from, so every month's model comes from one pass over the
    rows. The driver gets one row of sums per month.
    """
    spark = rows.sparkSession
    terms = [F.lit(1.0), *(F.col(f).cast("double") for f in BACKTEST_FEATURES), F.col("next_applications").cast("double")]
    size = len(terms)
    products = [F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i, size)]
    over = F.timestamp_micros(epoch_micros("snapshot") + 7 * MICROS_PER_DAY - 1)
    known_from = F.add_months(utc_month(over), 1)  # the first month that begins at or after the week's end
    learnable = {r["month"]: r for r in rows.groupBy(known_from.alias("month")).agg(*products).collect()}
    models_, total = [], np.zeros((size, size))
    for month in sorted(r["month"] for r in rows.select(utc_month("snapshot").alias("month")).distinct().collect()):
        for ready in sorted(m for m in learnable if m <= month):
            sums = learnable.pop(ready)
            total += [[sums[f"p{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)]
        scale = np.sqrt(np.diag(total))[:-1]
        if (scale > 0).all():
            scaled = total[:-1, :-1] / np.outer(scale, scale)
            if np.linalg.matrix_rank(scaled, tol=1e-12, hermitian=True) == size - 1:
                models_.append((month, int(total[0, 0]), (np.linalg.solve(scaled, total[:-1, -1] / scale) / scale).tolist()))
    known = spark.createDataFrame(models_, "month date, training_rows long, weights array<double>")
    placed = rows.withColumn("month", utc_month("snapshot")).join(F.broadcast(known), "month")  # one row per month
    label = F.col("next_applications").cast("double")
    raw = sum(F.col("weights")[i] * term for i, term in enumerate(terms[:-1]))
    errors = {"": clamp_count(raw), "naive_": F.col("applications_7d").cast("double")}
    out = placed.groupBy("month").agg(
        F.first("training_rows").alias("training_rows"), F.count("*").alias("test_rows"),
        *(F.sum(F.pow(label - guess, F.lit(2))).alias(f"{name}sse") for name, guess in errors.items()),
        (F.var_pop(label) * F.count("*")).alias("sst"), (F.min(label) < F.max(label)).alias("varies"),
    )
    scores = []
    for name in errors:
        scores.append(F.sqrt(F.col(f"{name}sse") / F.col("test_rows")).alias(f"{name}rmse"))
        scores.append(F.when(F.col("varies"), 1 - ratio(f"{name}sse", "sst")).alias(f"{name}r2"))
    return out.select("month", "training_rows", "test_rows", *scores)
