"""Streams stopped and restarted end with exactly the batch results."""

import datetime
import os

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adyield.plans import reports
from adyield.sources.schemas import AD_EVENTS
from adyield.sources.tables import read_table
from adyield.streaming import jobs, tables
from adyield.streaming.sources import event_stream
from compare import rows_match

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    """The event log cut, in file (arrival) order, into consecutive files."""
    src = read_table(spark, sf0001, "ad_events").coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = src.count()
    root = tmp_path_factory.mktemp("arrivals")
    files = []
    for k in range(PARTS):
        lo, hi = k * n // PARTS, (k + 1) * n // PARTS
        path = str(root / f"chunk-{k}")
        chunk = src.filter((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        chunk.coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")))
    return files


def _deliver(files, inbox, upto):
    for k in range(upto):
        target = os.path.join(inbox, f"ad_events-{k:03d}.parquet")
        if not os.path.exists(target):
            with open(files[k], "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            os.utime(target, (1_000_000 + k, 1_000_000 + k))


def _run_in_two_sittings(spark, files, inbox, start):
    _deliver(files, inbox, 2)
    jobs.run_to_end(start(event_stream(spark, inbox, max_files_per_trigger=1)))
    _deliver(files, inbox, PARTS)
    jobs.run_to_end(start(event_stream(spark, inbox, max_files_per_trigger=1)))


def test_billable_events_exactly_once(spark, sf0001, arrivals, tmp_path):
    inbox, out, ck = (str(tmp_path / n) for n in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    _run_in_two_sittings(spark, arrivals, inbox, lambda s: jobs.land_billable_events(s, out, ck))
    got = spark.read.parquet(out).select(*jobs.BILLABLE_COLUMNS).collect()
    from adyield.operators.rollup import kept_cpa_events

    want = kept_cpa_events(read_table(spark, sf0001, "ad_events")).select(*jobs.BILLABLE_COLUMNS).collect()
    assert rows_match(got, want) is None


def test_client_totals_after_restart(spark, sf0001, arrivals, tmp_path):
    inbox, root, ck = (str(tmp_path / n) for n in ("inbox", "state", "ck"))
    os.makedirs(inbox)
    _run_in_two_sittings(spark, arrivals, inbox, lambda s: jobs.maintain_client_totals(s, root, ck))
    got = jobs.read_client_totals(spark, root).collect()
    want = reports.client_performance(spark, sf0001).collect()
    assert rows_match(got, want) is None


def test_hourly_counts_within_lateness_bounds(spark, sf0001, arrivals, tmp_path):
    inbox, out, ck = (str(tmp_path / n) for n in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    _run_in_two_sittings(spark, arrivals, inbox, lambda s: jobs.maintain_hourly_counts(s, out, ck))
    got = {(r.source, r.window_start): r for r in jobs.read_hourly_counts(spark, out).collect()}

    pdf = read_table(spark, sf0001, "ad_events").toPandas()
    pdf = pdf[pdf["timestamp"].notna()].copy()
    pdf = pdf.sort_values("ingested_at", kind="stable")
    ts = pdf["timestamp"].astype("int64")
    ing = pdf["ingested_at"].astype("int64")
    prior = []
    best, last_ing, pending = None, None, None
    for t, i in zip(ts, ing):
        if last_ing is not None and i != last_ing:
            best = pending if best is None else max(best, pending)
            pending = None
        prior.append(best)
        pending = t if pending is None else max(pending, t)
        last_ing = i
    limit = 48 * 3600 * 10**9
    hour_ns = 3600 * 10**9
    everything, kept = Counter(), Counter()
    for src, t, p in zip(pdf["source"], ts, prior):
        k = (None if not isinstance(src, str) else src, t - t % hour_ns)
        everything[k] += 1
        if not (p is not None and t < p - limit):
            kept[k] += 1
    seen = {}
    for (src, hour), r in got.items():
        k = (src, int(pd.Timestamp(hour).value))
        seen[k] = r.events
        assert kept[k] <= r.events <= everything[k]
    assert set(kept) <= set(seen)


def test_hourly_watermark_on_built_rows(spark, tmp_path):
    """Made-up events: a later file carries one row 90 hours behind the stream
    (strictly late) and one 40 hours behind (must count); NULL times are ignored."""
    import datetime as dt

    from adyield.sources.schemas import AD_EVENTS

    t0 = dt.datetime(2025, 3, 1, 0, 0, tzinfo=dt.timezone.utc)

    def ev(i, source, hours, arrive):
        ts = None if hours is None else t0 + dt.timedelta(hours=hours, minutes=5)
        return (i, "j1", "c1", source, "CPA", 2, 1, 1, 1, 100, ts, t0 + dt.timedelta(hours=arrive))

    first = [ev(1, "A", 0, 0), ev(2, "A", 100, 100), ev(3, None, 0, 1), ev(4, "A", None, 2)]
    second = [ev(5, "A", 10, 101), ev(6, "A", 60, 102), ev(7, "A", 100, 103)]
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for k, rows in enumerate((first, second)):
        path = str(tmp_path / f"part-{k}")
        spark.createDataFrame(rows, AD_EVENTS).coalesce(1).write.parquet(path)
        src = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
        target = os.path.join(inbox, f"ad_events-{k}.parquet")
        with open(src, "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (1_000_000 + k, 1_000_000 + k))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_to_end(jobs.maintain_hourly_counts(event_stream(spark, inbox, max_files_per_trigger=1), out, ck))
    got = {(r.source, r.window_start.hour, r.window_start.day): r.events for r in jobs.read_hourly_counts(spark, out).collect()}
    assert got[("A", 0, 1)] == 1
    assert got[(None, 0, 1)] == 1
    assert got[("A", 4, 5)] == 2
    assert got[("A", 12, 3)] == 1
    assert got.get(("A", 10, 1), 0) in (0, 1)
    assert sum(got.values()) in (5, 6)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    path, schema = str(tmp_path / "table"), spark.createDataFrame([], "k int, v string, n int").schema

    def put(batch, *rows):
        tables.write_changes(spark.createDataFrame(rows, schema), batch, path)

    def held():
        return sorted(map(tuple, tables.current_rows(spark, path, schema, ["k"]).collect()))

    assert held() == []
    put(0, (1, "a", 1), (2, "b", None))
    put(1, (2, None, 5))
    put(1, (2, None, 6), (3, "c", 7))  # the same batch after a failure
    put(2)
    put(10, (3, "d", 8))
    assert held() == [(1, "a", 1), (2, None, 6), (3, "d", 8)]
