"""What spending buys: the effect of further job boards, steady costs per
application, running periods and subtotals.

All work on billed events: the latest delivery of each event, with a non-empty
``jobid``, medium exactly 'CPA', a client and a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import COST_SCALE, MICROS_PER_DAY, cost_per_application, epoch_micros, major_group, utc_month
from adyield.operators.outlook import FIRST_MONDAY, MICROS_PER_WEEK, billed
from adyield.operators.quality import canonical_source, deduplicated_events
from adyield.operators.rollup import AD_KEY
from adyield.runtime import shared_root


def _ad_weeks(events: DataFrame) -> DataFrame:
    """Per ad and week with an event: paid ``applications`` and the boards on which the ad ``started``."""
    week = F.floor((epoch_micros() - FIRST_MONDAY) / MICROS_PER_WEEK)
    by_board = billed(deduplicated_events(events)).groupBy(*AD_KEY, canonical_source("source").alias("board"), week.alias("week")).agg(
        F.coalesce(F.sum("applicationspaid"), F.lit(0)).alias("applications")
    )
    # Small from here on, and dealt by ad once for all that follows.
    first = F.min("week").over(Window.partitionBy(*AD_KEY, "board"))
    marked = by_board.repartition(*AD_KEY).withColumn("first", first)
    return marked.groupBy(*AD_KEY, "week").agg(
        F.sum("applications").alias("applications"), F.collect_list(F.when(F.col("week") == F.col("first"), F.col("board"))).alias("started")
    )


def board_start_effect(events: DataFrame, listings: DataFrame, weeks: int = 4) -> DataFrame:
    """How many paid applications an ad gains by starting on a further job board.

    A start counts if the ad already ran ``weeks`` weeks (from Monday, UTC), began on
    no other board within ``weeks`` weeks, and the log holds as many weeks after it.
    The ad is compared with ads that had an event in the same week, began on no board
    around it and are alike: in the occupation group of their first listing, their
    number of boards, and the binary digits of one more than their applications in the ``weeks`` weeks before.

    One row per board: ``starts``; ``compared``, those with an ad to compare with; and
    averages over these: applications ``before`` and ``after`` the start, ``usual_change``
    of the ads compared with, and ``gain``, what the ad's own change exceeds it by.
    ``gain_error`` is the standard error of ``gain``, NULL for a single start.
    """
    shared_root(events.sparkSession)
    panel = _ad_weeks(events).checkpoint()
    end = F.lit(panel.agg(F.max("week")).first()[0]).cast("bigint")
    codes = listings.where(F.col("datecreatedclient").isNotNull()).groupBy(*AD_KEY).agg(
        F.min(F.struct("datecreatedclient", "listing_id", "onetcode"))["onetcode"].alias("onetcode")
    )
    ad = Window.partitionBy(*AD_KEY).orderBy("week")  # one row per week

    def total(value: Column | str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(value).over(ad.rangeBetween(first, last)), F.lit(0))

    began = F.size("started")
    windows = panel.select(
        *AD_KEY, "week", "started", F.min("week").over(Window.partitionBy(*AD_KEY)).alias("first"),
        total("applications", -weeks, -1).alias("before"), total("applications", 0, weeks - 1).alias("after"),
        total(began, Window.unboundedPreceding, -1).alias("boards"), total(began, -weeks, weeks - 1).alias("near"),
    ).where((F.col("first") <= F.col("week") - weeks) & (F.col("week") + weeks <= end))
    alike = ["week", "major_group", "boards", "level"]
    ads = windows.join(codes, list(AD_KEY), "left").select(
        "week", F.coalesce(major_group("onetcode"), F.lit("")).alias("major_group"), "boards", F.length(F.bin(F.col("before") + 1)).alias("level"),
        "before", "after", "near", "started",
    )
    change = F.col("after") - F.col("before")
    usual = ads.where("near = 0").groupBy(*alike).agg(F.avg(change).alias("usual_change"))
    starts = ads.where((F.col("near") == 1) & (began == 1)).join(usual, alike, "left")
    compared, gain = F.col("usual_change").isNotNull(), change - F.col("usual_change")
    return starts.groupBy(F.col("started")[0].alias("board")).agg(
        F.count("*").alias("starts"), F.count("usual_change").alias("compared"),
        F.avg(F.when(compared, F.col("before"))).alias("before"), F.avg(F.when(compared, F.col("after"))).alias("after"),
        F.avg("usual_change").alias("usual_change"), F.avg(gain).alias("gain"),
        (F.stddev_samp(gain) / F.sqrt(F.count("usual_change"))).alias("gain_error"),
    )


def _variances(groups: DataFrame, parent: list[str]) -> tuple[float, float]:
    """Variance of the cost of one application within groups, and of the groups' true
    means around that of their parent (one-way analysis of variance; at least 0)."""
    n, cost = F.col("applications"), F.col("cost")
    inner = groups.groupBy(*parent).agg(
        F.sum(F.col("squares") - cost * cost / n).alias("within"), F.sum(F.col("events") - 1).alias("within_free"),
        (F.sum(cost * cost / n) - F.sum(cost) * F.sum(cost) / F.sum(n)).alias("between"), (F.count("*") - 1).alias("between_free"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("scale"),
    )
    sums = inner.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in inner.columns if c not in parent)).first()
    within = max(sums["within"] / sums["within_free"], 0.0) if sums["within_free"] else 0.0
    between = (sums["between"] - sums["between_free"] * within) / sums["scale"] if sums["scale"] > 0 else 0.0
    return within, max(between, 0.0)


def _weight(within: float, between: float) -> Column:
    """How far a group's own mean is trusted: fully if single applications cost the same."""
    noise = F.lit(within) / F.col("applications")
    return F.coalesce(F.try_divide(F.lit(between), F.lit(between) + noise), F.lit(1.0))


def smoothed_cpa(events: DataFrame) -> DataFrame:
    """Cost per application of each client on each board, steady where applications are few.

    ``smoothed_cpa`` lies between the client's own ``cpa`` and ``board_cpa``, which
    lies between the board's own and that of all boards. ``weight``, the share of
    the own value, grows with the applications and with how much true costs differ
    between clients of a board; both variances are estimated from the log.
    Events without a paid application or a cost don't count.
    """
    shared_root(events.sparkSession)
    n, cost = F.col("applicationspaid"), F.col("bestcost") / COST_SCALE
    kept = billed(deduplicated_events(events)).withColumn("board", canonical_source("source"))
    pairs = kept.where(F.col("board").isNotNull() & (n > 0) & F.col("bestcost").isNotNull()).groupBy("clientid", "board").agg(
        F.sum(n).alias("applications"), F.sum(cost).alias("cost"), F.sum(cost * cost / n).alias("squares"), F.count("*").alias("events")
    ).checkpoint()
    boards = pairs.groupBy("board").agg(*(F.sum(c).alias(c) for c in ("applications", "cost", "squares", "events")))
    overall = F.lit(boards.agg(F.try_divide(F.sum("cost"), F.sum("applications"))).first()[0]).cast("double")
    own = F.col("cost") / F.col("applications")
    steady = boards.select("board", (overall + _weight(*_variances(boards, [])) * (own - overall)).alias("board_cpa"))
    return pairs.withColumn("weight", _weight(*_variances(pairs, ["board"]))).join(steady, "board").select(
        "clientid", "board", "applications", own.alias("cpa"), "board_cpa", "weight",
        (F.col("board_cpa") + F.col("weight") * (own - F.col("board_cpa"))).alias("smoothed_cpa"),
    )


def ad_pauses(events: DataFrame, days: int = 7) -> DataFrame:
    """The periods in which each ad ran or paused: ``jobid, clientid, status, first_day, last_day, applications``.

    An ad pauses when ``days`` or more whole days (UTC) in a row have no event; shorter
    breaks belong to the running period. A pause ends the day before the next
    event or, if none follows, on the day of the latest event of all ads.
    """
    shared_root(events.sparkSession)
    number = F.floor(epoch_micros() / MICROS_PER_DAY)
    daily = billed(deduplicated_events(events)).groupBy(*AD_KEY, number.alias("day")).agg(
        F.coalesce(F.sum("applicationspaid"), F.lit(0)).alias("applications")
    ).checkpoint()
    end = F.lit(daily.agg(F.max("day")).first()[0]).cast("bigint")
    at = F.timestamp_micros(F.col("day") * MICROS_PER_DAY)
    runs = daily.withColumn("at", at).groupBy(*AD_KEY, F.session_window("at", f"{days} days 12 hours")).agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("applications").alias("applications")
    )
    following = F.lead("first").over(Window.partitionBy(*AD_KEY).orderBy("first"))  # one row per run
    pause_end = F.coalesce(following - 1, end)

    def period(status: str, first: Column, last: Column, applications: Column) -> Column:
        dates = (F.date_from_unix_date(x.cast("int")).alias(name) for x, name in ((first, "first_day"), (last, "last_day")))
        return F.struct(F.lit(status).alias("status"), *dates, applications.cast("bigint").alias("applications"))

    ran = period("running", F.col("first"), F.col("last"), F.col("applications"))
    paused = period("paused", F.col("last") + 1, F.col("pause_end"), F.lit(0))
    periods = F.when(F.col("pause_end") - F.col("last") >= days, F.array(ran, paused)).otherwise(F.array(ran))
    return runs.withColumn("pause_end", pause_end).select(*AD_KEY, F.inline(periods))


def spend_cube(events: DataFrame) -> DataFrame:
    """Spend by client, board and month (UTC) with all subtotals.

    ``all_clients``, ``all_boards`` and ``all_months`` mark what a row sums over, so a
    NULL ``board`` without its mark stands for events that name no board.
    """
    keys = {"clientid": "all_clients", "board": "all_boards", "month": "all_months"}
    kept = billed(deduplicated_events(events)).withColumn("board", canonical_source("source")).withColumn("month", utc_month())
    measures = {"events": F.lit(1), "visits": F.col("visitspaid"), "applications": F.col("applicationspaid"), "cost": F.col("billable_cost")}
    cells = kept.groupBy(*keys).agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in measures.items()))
    cube = cells.cube(*keys).agg(*((F.grouping(k) == 1).alias(mark) for k, mark in keys.items()), *(F.sum(m).alias(m) for m in measures))
    return cube.select(
        *keys, *keys.values(), "events", "visits", "applications", (F.col("cost") / COST_SCALE).alias("spend"),
        cost_per_application("cost", "applications").alias("cpa"),
    )
