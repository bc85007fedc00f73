"""Spending jobs against plain Python versions that walk over the whole log row by row."""

import datetime
import itertools
import math
import os
from collections import defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from adyield.plans import reports
from adyield.sources.schemas import AD_EVENTS
from adyield.sources.tables import read_table
from compare import rows_match
from event_log import DAY, Log, cost, day


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    return Log(spark, folder)


def board_of(r):
    return (r["source"] or "").split("?")[0].strip(" \t\r\n").lower() or None


def test_effect_of_a_further_board(spark, folder, log):
    listings = read_table(spark, folder, "job_listings").where("datecreatedclient is not null")
    first = {}
    for r in listings.select("jobid", "clientid", F.unix_micros(F.col("datecreatedclient").cast("timestamp")), "listing_id", "onetcode").collect():
        first[r[:2]] = min(first.get(r[:2], r[2:]), r[2:], key=lambda x: x[:2])
    applications, starts = defaultdict(lambda: defaultdict(int)), defaultdict(dict)
    for r in log.latest():
        ad, week = (r["jobid"], r["clientid"]), (r["timestamp"] // DAY - 4) // 7
        applications[ad][week] += r["applicationspaid"] or 0
        if board := board_of(r):
            starts[ad][board] = min(starts[ad].get(board, week), week)
    end = max(week for weeks in applications.values() for week in weeks)
    usual, started = defaultdict(list), []
    for ad, weeks in applications.items():
        code = (first[ad][2] if ad in first else None) or ""
        group = code[:2] if code[:2].isdigit() and code[2:3] == "-" else ""
        for week in weeks:
            if min(weeks) > week - 4 or week + 4 > end:
                continue
            before = sum(n for w, n in weeks.items() if week - 4 <= w < week)
            after = sum(n for w, n in weeks.items() if week <= w < week + 4)
            alike = week, group, sum(w < week for w in starts[ad].values()), (before + 1).bit_length()
            near = [(w, board) for board, w in starts[ad].items() if week - 4 <= w < week + 4]
            if not near:
                usual[alike].append(after - before)
            elif len(near) == 1 and near[0][0] == week:
                started.append((near[0][1], alike, before, after))
    want = []
    for board in {s[0] for s in started}:
        own = [s[1:] for s in started if s[0] == board]
        known = [(b, a, fmean(usual[alike])) for alike, b, a in own if alike in usual]
        gains = [a - b - u for b, a, u in known]
        means = [fmean(x) for x in (*zip(*known), gains)] if known else [None] * 4
        want.append((board, len(own), len(known), *means, stdev(gains) / math.sqrt(len(gains)) if len(gains) > 1 else None))
    assert rows_match(reports.board_start_effect(spark, folder).collect(), want) is None


def made_events(spark, rows):
    """Events made up for a test: dicts of the columns that matter to it."""
    at = datetime.datetime(2025, 3, 3, 12, tzinfo=datetime.timezone.utc)
    usual = {"jobid": "1", "clientid": "CL1", "source": "alpha", "medium": "CPA", "visitspaid": 1, "applicationspaid": 1, "bestcost": 10000,
             "timestamp": at, "ingested_at": at}
    return spark.createDataFrame([tuple({**usual, "event_id": i, **r}.get(f.name) for f in AD_EVENTS) for i, r in enumerate(rows)], AD_EVENTS)


def test_a_board_that_adds_applications(spark):
    from adyield.operators.spending import board_start_effect

    monday = datetime.datetime(2025, 3, 3, 12, tzinfo=datetime.timezone.utc)
    rows = []
    for ad, week in itertools.product(range(20), range(12)):
        at = monday + datetime.timedelta(weeks=week)
        rows.append({"jobid": str(ad), "timestamp": at, "ingested_at": at, "applicationspaid": 2 + (week >= 6)})  # all ads gain one a week
        if ad < 5 and week >= 6:
            rows.append({"jobid": str(ad), "timestamp": at, "ingested_at": at, "source": "beta", "applicationspaid": 3})
    listings = spark.createDataFrame([], "jobid string, clientid string, listing_id long, onetcode string, datecreatedclient timestamp")
    [found] = board_start_effect(made_events(spark, rows), listings).collect()
    assert tuple(found) == ("beta", 5, 5, 8.0, 24.0, 4.0, 12.0, 0.0)


def test_smoothed_costs(spark, folder, log):
    pairs = defaultdict(list)
    for r in log.latest():
        if board_of(r) and (r["applicationspaid"] or 0) > 0 and r["bestcost"] is not None:
            pairs[r["clientid"], board_of(r)].append((r["applicationspaid"], r["bestcost"] / 10000))

    def mean(events):
        return sum(c for _, c in events) / sum(n for n, _ in events)

    def variances(families):
        """``families``: for each parent, the events of each of its groups."""
        groups = [g for family in families for g in family]
        within = sum(n * (c / n - mean(g)) ** 2 for g in groups for n, c in g)
        free = sum(len(g) - 1 for g in groups)
        within = within / free if free else 0.0
        between, scale = 0.0, 0.0
        for family in families:
            sizes, centre = [sum(n for n, _ in g) for g in family], mean([e for g in family for e in g])
            between += sum(n * (mean(g) - centre) ** 2 for n, g in zip(sizes, family)) - (len(family) - 1) * within
            scale += sum(sizes) - sum(n * n for n in sizes) / sum(sizes)
        return within, max(between / scale, 0.0) if scale else 0.0

    def weight(events, within, between):
        noise = within / sum(n for n, _ in events)
        return between / (between + noise) if between + noise else 1.0

    boards = defaultdict(list)
    for (_, board), events in pairs.items():
        boards[board].append(events)
    merged = {b: [e for g in groups for e in g] for b, groups in boards.items()}
    overall = mean([e for events in merged.values() for e in events])
    over_boards, over_clients = variances([list(merged.values())]), variances(list(boards.values()))
    want = []
    for (client, board), events in pairs.items():
        steady = overall + weight(merged[board], *over_boards) * (mean(merged[board]) - overall)
        own = weight(events, *over_clients)
        want.append((client, board, sum(n for n, _ in events), mean(events), steady, own, steady + own * (mean(events) - steady)))
    assert rows_match(reports.smoothed_cpa(spark, folder).collect(), want, rel=1e-6) is None


def test_periods_of_running_and_pausing(spark, folder, log):
    ads = defaultdict(lambda: defaultdict(int))
    for r in log.latest():
        ads[r["jobid"], r["clientid"]][r["timestamp"] // DAY] += r["applicationspaid"] or 0
    end, want = max(d for days in ads.values() for d in days), []
    for ad, days in ads.items():
        runs = []
        for d in sorted(days):
            if runs and d - runs[-1][1] <= 7:
                runs[-1][1:] = d, runs[-1][2] + days[d]
            else:
                runs.append([d, d, days[d]])
        for run, following in itertools.zip_longest(runs, runs[1:]):
            want.append((*ad, "running", day(run[0] * DAY), day(run[1] * DAY), run[2]))
            until = following[0] - 1 if following else end
            if until - run[1] >= 7:
                want.append((*ad, "paused", day((run[1] + 1) * DAY), day(until * DAY), 0))
    assert rows_match(reports.ad_pauses(spark, folder).collect(), want) is None


def test_subtotals(spark, folder, log):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for r in log.latest():
        keys = r["clientid"], board_of(r), day(r["timestamp"]).replace(day=1)
        for marks in itertools.product((False, True), repeat=3):
            total = totals[tuple(None if m else k for k, m in zip(keys, marks)) + marks]
            for i, value in enumerate((1, r["visitspaid"] or 0, r["applicationspaid"] or 0, cost(r))):
                total[i] += value
    want = [(*k, e, v, n, c / 10000, c / n / 10000 if n else None) for k, (e, v, n, c) in totals.items()]
    assert rows_match(reports.spend_cube(spark, folder).collect(), want) is None


@pytest.mark.parametrize("job", ["smoothed_cpa", "ad_pauses", "spend_cube"])
def test_an_empty_log_has_no_rows(spark, job):
    from adyield.operators import spending

    found = getattr(spending, job)(made_events(spark, [])).collect()
    assert [r for r in found if r[0] is not None] == []
