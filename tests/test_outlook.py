"""Outlook jobs against plain Python versions that walk over the whole log row by row."""

import datetime
import math
import os
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.operators import outlook
from adyield.operators.dimension import STATES, ad_dimension
from adyield.plans import forecasting, reports
from adyield.sources.schemas import AD_EVENTS, JOB_LISTINGS
from adyield.sources.tables import read_table
from compare import rows_match
from event_log import DAY, EPOCH, Log, cost, day


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    return Log(spark, folder)


def test_waits_for_a_first_application(spark, folder, log):
    listings = read_table(spark, folder, "job_listings").where("datecreatedclient is not null")
    first = {}
    for r in listings.select("jobid", "clientid", F.unix_micros(F.col("datecreatedclient").cast("timestamp")), "listing_id", "onetcode").collect():
        first[r[:2]] = min(first.get(r[:2], r[2:]), r[2:], key=lambda x: x[:2])
    applied, end = {}, 0
    for r in log.latest():
        ad, end = (r["jobid"], r["clientid"]), max(end, r["timestamp"])
        applied.setdefault(ad, math.inf)
        if (r["applicationspaid"] or 0) > 0:
            applied[ad] = min(applied[ad], r["timestamp"])
    groups = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for ad, at in applied.items():
        if ad in first:
            created, _, code = first[ad]
            group = code[:2] if code and code[:2].isdigit() and code[2:3] == "-" else None
            groups[group][max(0, (min(at, end) if at < math.inf else end) - created) // DAY][at == math.inf] += 1
    want = []
    for group, days in groups.items():
        risk, share = sum(map(sum, days.values())), 1.0
        for n, (done, waiting) in sorted(days.items()):
            share *= 1 - done / risk
            want.append((group, n, risk, done, waiting, share))
            risk -= done + waiting
    assert rows_match(reports.first_application_time(spark, folder).collect(), want) is None


def test_budgets_have_one_marginal_cost(spark, folder, log):
    weeks = defaultdict(lambda: [0, 0])
    for r in log.latest():
        board = (r["source"] or "").split("?")[0].strip(" \t\r\n").lower()
        if board:
            monday = day(r["timestamp"]) - datetime.timedelta(day(r["timestamp"]).weekday())
            week = weeks[r["clientid"], board, monday]
            week[0] += cost(r)
            week[1] += r["applicationspaid"] or 0
    pairs = defaultdict(list)
    for (client, board, _), (spend, applications) in weeks.items():
        if spend > 0 and applications > 0:
            pairs[client, board].append((spend / 10000, applications))
    xy, xx = defaultdict(float), defaultdict(float)
    for (_, board), found in pairs.items():
        if len({s for s, _ in found}) > 1:
            x, y = np.log(np.array(found)).T
            xy[board] += ((x - x.mean()) * (y - y.mean())).sum()
            xx[board] += ((x - x.mean()) ** 2).sum()
    got = reports.budget_split(spark, folder).collect()
    assert {(r.clientid, r.board) for r in got} == set(pairs)
    clients = defaultdict(list)
    for r in got:
        found = pairs[r.clientid, r.board]
        e = min(max(xy[r.board] / xx[r.board], 0.1), 0.9) if xx[r.board] else 0.5
        level = sum(n for _, n in found) / sum(s**e for s, _ in found)
        today = sum(s for s, _ in found) / len(found)
        assert (r.elasticity, r.current_spend, r.current_applications) == pytest.approx((e, today, level * today**e), rel=1e-6)
        assert r.proposed_applications == pytest.approx(level * r.proposed_spend**e, rel=1e-6)
        clients[r.clientid].append(r)
    for rows in clients.values():
        assert sum(r.proposed_spend for r in rows) == pytest.approx(sum(r.current_spend for r in rows), rel=1e-9)
        marginal = [r.proposed_spend / (r.elasticity * r.proposed_applications) for r in rows]
        assert max(marginal) == pytest.approx(min(marginal), rel=1e-9)
        assert sum(r.proposed_applications for r in rows) >= sum(r.current_applications for r in rows) * (1 - 1e-9)


def test_months_as_known_at_their_end(spark, folder, log):
    def month(r):
        return day(r["timestamp"]).replace(day=1)

    want = defaultdict(lambda: [0] * 6)
    current = log.latest()
    for m in {month(r) for r in log.rows if r["timestamp"] is not None}:
        end = (m.replace(day=28) + datetime.timedelta(4)).replace(day=1)
        for side, rows in ((0, log.latest((end - EPOCH).days * DAY)), (1, current)):
            for r in rows:
                if month(r) == m:
                    total = want[r["clientid"], m]
                    for at, value in enumerate((1, r["applicationspaid"] or 0, cost(r))):
                        total[2 * at + side] += value
    want = [(*k, *v, v[5] - v[4]) for k, v in want.items()]
    assert rows_match(reports.restated_totals(spark, folder).collect(), want) is None


def test_unusual_days(spark, folder, log):
    spend, first = defaultdict(int), {}
    for r in log.latest():
        at = day(r["timestamp"])
        spend[r["clientid"], at] += cost(r)
        first[r["clientid"]] = min(first.get(r["clientid"], at), at)
    end, want = max(d for _, d in spend), []
    for client, start in first.items():
        for n in range(56, (end - start).days + 1):
            at = start + datetime.timedelta(n)
            value = spend.get((client, at), 0) / 10000
            before = [spend.get((client, at - datetime.timedelta(7 * k)), 0) / 10000 for k in range(1, 9)]
            usual = median(before)
            spread = median(abs(x - usual) for x in before)
            score = (value - usual) / spread if spread else None
            want.append((client, at, value, usual, spread, score, None if score is None else abs(score) > 5))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.spend_anomalies(spark, folder).collect()}
    assert set(got) == {w[:2] for w in want}
    for w in want:
        *numbers, score, unusual = got[w[:2]]
        assert numbers == pytest.approx(w[2:5], rel=1e-9) and unusual == w[6]
        assert (score is None and w[5] is None) or score == pytest.approx(w[5], rel=1e-9)


@pytest.fixture(scope="module")
def snapshots(spark, folder, tmp_path_factory):
    return forecasting.training_snapshots(spark, folder, str(tmp_path_factory.mktemp("rows") / "snapshots"))


def test_snapshots_hold_no_hindsight(snapshots, log):
    current = log.latest()
    end, first = max(r["timestamp"] for r in current), min(r["timestamp"] for r in log.rows if r["timestamp"] is not None)
    ahead, want = defaultdict(int), []
    week = 7 * DAY
    for r in current:
        ahead[r["jobid"], r["clientid"], (r["timestamp"] - 4 * DAY) // week * week + 4 * DAY] += r["applicationspaid"] or 0
    monday = (first - 4 * DAY) // week * week + 4 * DAY
    while monday <= end:
        ads = defaultdict(list)
        for r in log.latest(monday):
            if r["timestamp"] < monday:
                ads[r["jobid"], r["clientid"]].append(r)
        for ad, rows in ads.items():
            def total(column, days=10**6):
                return sum(r[column] or 0 for r in rows if r["timestamp"] >= monday - days * DAY)

            if any(r["timestamp"] >= monday - 28 * DAY for r in rows):
                n = total("applicationspaid")
                want.append((*ad, monday, total("visitspaid"), n, total("visitspaid", 7), total("applicationspaid", 7),
                             sum(map(cost, rows)) / n / 10000 if n else None, (monday - min(r["timestamp"] for r in rows)) / DAY,
                             ahead[(*ad, monday)] if monday + week <= end else None))
        monday += week
    got = snapshots.withColumn("snapshot", F.unix_micros("snapshot")).collect()
    assert rows_match(got, want) is None


def test_backtest_learns_from_the_past(snapshots):
    rows = snapshots.where("next_applications is not null").collect()
    want = []
    for m in sorted({r.snapshot.date().replace(day=1) for r in rows}):
        past = [r for r in rows if (r.snapshot + datetime.timedelta(7)).date() <= m]
        test = [r for r in rows if r.snapshot.date().replace(day=1) == m]
        x = np.array([[1, r.visits_7d, r.applications_7d, r.age] for r in past], float).reshape(-1, 4)
        if len(x) < 4 or np.linalg.matrix_rank(x) < 4:
            continue
        weights = np.linalg.lstsq(x, np.array([r.next_applications for r in past], float), rcond=None)[0]
        label = np.array([r.next_applications for r in test], float)
        raw = np.array([[1, r.visits_7d, r.applications_7d, r.age] for r in test]) @ weights
        scores = []
        for guess in (np.maximum(np.floor(raw + 0.5), 0), np.array([r.applications_7d for r in test], float)):
            sse, sst = ((label - guess) ** 2).sum(), ((label - label.mean()) ** 2).sum()
            scores += [math.sqrt(sse / len(test)), 1 - sse / sst if label.min() < label.max() else None]
        want.append((m, len(past), len(test), *scores))
    assert rows_match(forecasting.backtest(snapshots.where("next_applications is not null")).collect(), want) is None


def test_intervals_hold_as_often_as_they_should(spark, sf001):
    rows = forecasting.forecast_intervals(spark, sf001).collect()
    plain = {(r.jobid, r.clientid): r for r in forecasting.early_ad_forecast(spark, sf001).collect()}
    assert {(r.jobid, r.clientid): r.applications_30d for r in rows} == {k: r.applications_30d for k, r in plain.items()}
    known = [r for r in rows if r.applications_30d is not None]
    assert all(r.covered == (r.low <= r.applications_30d <= r.high) for r in known) and len(known) < len(rows)
    assert 0.8 < sum(r.covered for r in known) / len(known) < 0.98
    early = datetime.datetime(2025, 1, 2, tzinfo=datetime.timezone.utc)
    few = forecasting.forecast_intervals(spark, sf001, calibrate_from=early)  # no ad to learn from
    assert {(r.forecast, r.low, r.covered) for r in few.collect()} == {(None, None, None)}


def test_nth_smallest(spark):
    df = spark.range(1000).select(F.floor((F.col("id") * 7919) % 1000 / 3).cast("double").alias("x"))
    assert [forecasting.nth_smallest(df, "x", n) for n in (1, 4, 500, 1000)] == [0, 1, 166, 333]
    with pytest.raises(ValueError):
        forecasting.nth_smallest(df, "x", 1001)


def test_dimension_keeps_the_latest_spelling(spark):
    """Listing records made up for the test."""
    at = datetime.datetime(2025, 1, 1)
    later = at + datetime.timedelta(1)
    records = [
        (1, at, " tx\n", " Köln , area", "151132"), (2, later, "new york", "ÉVRY", "15-1132.07"), (3, later, "Narnia", ",", "n/a"),
        (4, None, "OH", "old", "99-9999"), (5, later, None, None, " 11-2022"),
    ]
    base = {"jobid": "1", "clientid": "C", "title": None}
    rows = [{**base, **dict(zip(("listing_id", "datecreatedclient", "state", "city", "onetcode"), r))} for r in records]
    rows += [{**rows[3], "listing_id": 6, "jobid": j} for j in ("", "2")]
    got = ad_dimension(spark.createDataFrame([tuple(r[f.name] for f in JOB_LISTINGS) for r in rows], JOB_LISTINGS)).collect()
    assert sorted(map(tuple, got)) == [("1", "C", "NY", "évry", "11-2022.00", at, 5), ("2", "C", "OH", "old", "99-9999.00", None, 1)]
    assert len(STATES) == 51


def test_empty_logs_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], AD_EVENTS).write.parquet(str(tmp_path / "ad_events.parquet"))
    spark.createDataFrame([], JOB_LISTINGS).write.parquet(str(tmp_path / "job_listings.parquet"))
    jobs = [reports.first_application_time, reports.budget_split, reports.restated_totals, reports.spend_anomalies, reports.ad_dimension,
            forecasting.training_snapshots, forecasting.retraining_backtest, forecasting.forecast_intervals]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * len(jobs)
    assert outlook.weekly_returns(read_table(spark, str(tmp_path), "ad_events")).count() == 0
