"""What clients and ads can expect: waits for a first application, returns of
budgets, unusual days, restated months and training rows free of hindsight.

All work on billed events: the latest delivery of each event, with a non-empty
``jobid``, medium exactly 'CPA', a client and a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import COST_SCALE, MICROS_PER_DAY, epoch_micros, major_group, ratio, utc_day, utc_month
from adyield.operators.quality import DELIVERY_ORDER, canonical_source, deduplicated_events
from adyield.operators.rollup import AD_KEY, kept_cpa_events
from adyield.runtime import shared_root

MICROS_PER_WEEK = 7 * MICROS_PER_DAY
FIRST_MONDAY = 4 * MICROS_PER_DAY  # 1970-01-05
RECENT_WEEKS = 4


def billed(events: DataFrame) -> DataFrame:
    """Events with an ad, a client, a time and a billed medium, plus ``billable_cost``; repeats count."""
    return kept_cpa_events(events).where(F.col("clientid").isNotNull() & F.col("timestamp").isNotNull())


def known_until(events: DataFrame) -> DataFrame:
    """Every delivery with ``superseded_at``, the arrival of the next better one of the
    same event; NULL for the one that stands today. What was known of an event at
    some time is the delivery that had arrived and wasn't superseded before then."""
    later = Window.partitionBy("event_id").orderBy(*DELIVERY_ORDER)
    return events.withColumn("superseded_at", F.lead("ingested_at").over(later))


def first_application_time(events: DataFrame, listings: DataFrame) -> DataFrame:
    """How long ads wait for their first paid application, by occupation group.

    An ad starts with its first listing (of equal times, the lowest
    ``listing_id``), whose code gives the group. Ads without an application yet
    wait until the latest event of all. One row per group and number of whole days
    that occurs: ``at_risk`` ads waited at least as long, ``applied`` and
    ``waiting`` ended there, and ``waiting_share`` is the Kaplan-Meier estimate
    of the ads that still wait afterwards.
    """
    shared_root(events.sparkSession)
    applied_at = F.min(F.when(F.col("applicationspaid") > 0, epoch_micros("timestamp")))
    ads = billed(deduplicated_events(events)).groupBy(*AD_KEY).agg(
        applied_at.alias("applied_at"), F.max(epoch_micros("timestamp")).alias("latest")
    ).checkpoint()
    end = F.lit(ads.agg(F.max("latest")).first()[0]).cast("bigint")
    starts = listings.where(F.col("datecreatedclient").isNotNull()).groupBy(*AD_KEY).agg(
        F.min(F.struct("datecreatedclient", "listing_id", "onetcode")).alias("first")
    )
    waited = F.coalesce("applied_at", end) - epoch_micros("first.datecreatedclient")
    counts = ads.join(starts, list(AD_KEY)).groupBy(
        major_group("first.onetcode").alias("major_group"), F.greatest(F.floor(waited / MICROS_PER_DAY), F.lit(0)).alias("days")
    ).agg(F.count("applied_at").alias("applied"), F.count(F.when(F.col("applied_at").isNull(), 1)).alias("waiting"))
    # One row per group and day from here on.
    from_here = Window.partitionBy("major_group").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("major_group").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("applied") + F.col("waiting")).over(from_here))
    return at_risk.select(
        "major_group", "days", "at_risk", "applied", "waiting",
        F.product(1 - F.col("applied") / F.col("at_risk")).over(so_far).alias("waiting_share"),
    )


def weekly_returns(events: DataFrame) -> DataFrame:
    """Weeks (from Monday, UTC) in which a client's spend on a board brought applications:
    ``clientid, board, cost, applications``."""
    kept = billed(deduplicated_events(events)).withColumn("board", canonical_source("source")).where(F.col("board").isNotNull())
    weeks = kept.groupBy("clientid", "board", F.trunc(utc_day(), "week").alias("week")).agg(
        F.sum("billable_cost").alias("cost"), F.sum("applicationspaid").alias("applications")
    )
    return weeks.where((F.col("cost") > 0) & (F.col("applications") > 0))


def elasticities(weeks: DataFrame) -> DataFrame:
    """``board, elasticity``: by how many percent applications grow with a percent of spend.

    The slope of log applications on log spend, both as differences from the means
    of their client and board, kept between 0.1 and 0.9; 0.5 where no client's
    spend ever varied.
    """
    pair = Window.partitionBy("clientid", "board")  # at most one row per week
    spend, applications = F.log("cost"), F.log("applications")
    varies = F.min("cost").over(pair) < F.max("cost").over(pair)
    spread = weeks.select(
        "board", (spend - F.avg(spend).over(pair)).alias("x"), (applications - F.avg(applications).over(pair)).alias("y"), varies.alias("varies")
    )
    slope = F.sum(F.when(F.col("varies"), F.col("x") * F.col("y"))) / F.sum(F.when(F.col("varies"), F.col("x") * F.col("x")))
    return spread.groupBy("board").agg(F.least(F.greatest(F.coalesce(slope, F.lit(0.5)), F.lit(0.1)), F.lit(0.9)).alias("elasticity"))


def _marginal_cost(boards: Column, budget: Column) -> Column:
    """Log of the marginal return at which the boards together cost ``budget``.

    A board's spend at that return is ``exp((worth - t) / (1 - elasticity))``; it
    falls as ``t`` rises, so halving an interval 60 times finds ``t``.
    """
    def bound(spend: Column) -> Column:
        return F.array_max(F.transform(boards, lambda b: b["worth"] - (1 - b["elasticity"]) * F.log(spend)))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        total = F.aggregate(boards, F.lit(0.0), lambda sum_, b: sum_ + F.exp((b["worth"] - middle) / (1 - b["elasticity"])))
        return F.struct(F.when(total > budget, middle).otherwise(range_["low"]).alias("low"),
                        F.when(total > budget, range_["high"]).otherwise(middle).alias("high"))

    start = F.struct(bound(budget).alias("low"), bound(budget / F.size(boards)).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, halve, lambda r: (r["low"] + r["high"]) / 2)


def budget_split(events: DataFrame) -> DataFrame:
    """The division of each client's weekly budget over its job boards that brings most applications.

    A board's applications are expected to grow as ``level * spend ** elasticity``,
    so each further unit of spend brings less. The best division has the same
    marginal cost on every board; it adds up to what the client spends today.
    """
    weeks = weekly_returns(events)
    spend = F.col("cost") / COST_SCALE
    placed = weeks.join(elasticities(weeks), "board")
    pairs = placed.groupBy("clientid", "board", "elasticity").agg(
        F.avg(spend).alias("current_spend"), (F.sum("applications") / F.sum(F.pow(spend, "elasticity"))).alias("level")
    )
    worth = F.log(F.col("level") * F.col("elasticity"))
    boards = pairs.withColumn("worth", worth).groupBy("clientid").agg(
        F.collect_list(F.struct("board", "elasticity", "current_spend", "level", "worth")).alias("boards"), F.sum("current_spend").alias("budget")
    )
    solved = boards.withColumn("t", _marginal_cost(F.col("boards"), F.col("budget")))
    split = solved.select("clientid", "t", F.inline("boards"))

    def expected(spend: str) -> Column:
        return F.col("level") * F.pow(spend, "elasticity")

    return split.withColumn("proposed_spend", F.exp((F.col("worth") - F.col("t")) / (1 - F.col("elasticity")))).select(
        "clientid", "board", "elasticity", "current_spend", "proposed_spend",
        expected("current_spend").alias("current_applications"), expected("proposed_spend").alias("proposed_applications"),
    )


def restated_totals(events: DataFrame) -> DataFrame:
    """Monthly client totals as known when the month (UTC) ended and as known now.

    Costs are in 1/10,000 currency units. A side without events has 0.
    """
    month = utc_month("timestamp")
    month_end = F.unix_date(F.add_months(month, 1)).cast("bigint") * MICROS_PER_DAY
    deliveries = billed(known_until(events)).select(
        "clientid", month.alias("month"), "applicationspaid", "billable_cost", F.col("superseded_at").isNull().alias("current"),
        ((epoch_micros("ingested_at") < month_end) & (F.col("superseded_at").isNull() | (epoch_micros("superseded_at") >= month_end))).alias("reported"),
    ).where("current or reported")

    def total(side: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col(side), value)), F.lit(0))

    sides = ("reported", "current")
    measures = {"events": F.lit(1).cast("bigint"), "applications": F.col("applicationspaid"), "cost": F.col("billable_cost")}
    sums = [total(side, value).alias(f"{side}_{name}") for name, value in measures.items() for side in sides]
    out = deliveries.groupBy("clientid", "month").agg(*sums)
    return out.withColumn("cost_change", F.col("current_cost") - F.col("reported_cost"))


def _median(values: Column) -> Column:
    """Of an even number of values: the mean of the middle two."""
    ordered, half = F.array_sort(values), F.size(values) / 2
    return (F.get(ordered, half.cast("int") - 1) + F.get(ordered, half.cast("int"))) / 2


def spend_anomalies(events: DataFrame, weeks: int = 8, limit: float = 5.0) -> DataFrame:
    """Days on which a client's spend leaves its usual level for that weekday.

    Days (UTC) without events have a spend of 0, up to the latest event of all
    clients. A day is compared with the same weekday of the ``weeks`` weeks (an
    even number) before: ``expected`` is their median, ``spread`` the median distance from
    it, and ``score`` the day's distance in spreads, NULL if they never differ.
    """
    shared_root(events.sparkSession)
    daily = billed(deduplicated_events(events)).groupBy("clientid", utc_day().alias("day")).agg(
        (F.coalesce(F.sum("billable_cost"), F.lit(0)) / COST_SCALE).alias("spend")
    ).checkpoint()
    end = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    days = daily.groupBy("clientid").agg(F.min("day").alias("first")).select("clientid", F.explode(F.sequence("first", end)).alias("day"))
    filled = days.join(daily, ["clientid", "day"], "left").select("clientid", "day", F.coalesce("spend", F.lit(0.0)).alias("spend"))
    in_order = Window.partitionBy("clientid").orderBy("day")  # one row per day
    before = F.array(*(F.lag("spend", 7 * week).over(in_order) for week in range(1, weeks + 1)))
    compared = filled.withColumn("before", before).where(F.get("before", F.lit(weeks - 1)).isNotNull())
    expected = compared.withColumn("expected", _median(F.col("before")))
    spread = expected.withColumn("spread", _median(F.transform("before", lambda x: F.abs(x - F.col("expected")))))
    scored = spread.withColumn("score", ratio(F.col("spend") - F.col("expected"), "spread"))
    return scored.select("clientid", "day", "spend", "expected", "spread", "score", (F.abs("score") > limit).alias("unusual"))


def training_snapshots(events: DataFrame) -> DataFrame:
    """What was known about each ad every Monday 00:00 UTC, and its applications in the week after.

    One row per ad and Monday with a known event in the 28 days before. A delivery
    is known from the first Monday after its arrival and its event time until a
    better one has arrived. Deliveries that stand today are added once and carried on by
    running totals; the few superseded ones are added to each Monday they were known at.
    """
    shared_root(events.sparkSession)

    def monday_after(micros: Column) -> Column:
        return (F.floor((micros - FIRST_MONDAY) / MICROS_PER_WEEK) + 1) * MICROS_PER_WEEK + FIRST_MONDAY

    week = F.lit(MICROS_PER_WEEK).cast("bigint")
    at, stands = epoch_micros("timestamp"), F.col("superseded_at").isNull()
    # A delivery that arrives at a Monday's very start isn't known then, so one replaced there still is.
    last_known = monday_after(epoch_micros("superseded_at")) - week
    rows = billed(known_until(events)).select(
        *AD_KEY, at.alias("at"), stands.alias("stands"), monday_after(at).alias("soonest"),
        F.greatest(monday_after(at), monday_after(epoch_micros("ingested_at"))).alias("since"), last_known.alias("until"),
        F.coalesce("visitspaid", F.lit(0)).alias("v"), F.coalesce("applicationspaid", F.lit(0)).alias("n"), F.coalesce("billable_cost", F.lit(0)).alias("c"),
    )
    recent_end = F.col("soonest") + (RECENT_WEEKS - 1) * week
    last = F.when(F.col("stands"), F.greatest("since", recent_end)).otherwise(F.col("until"))
    known = F.when(F.col("since") <= last, F.sequence("since", last, week)).otherwise(F.array().cast("array<bigint>"))
    following = F.when(F.col("stands"), F.array(F.col("soonest") - week)).otherwise(F.array().cast("array<bigint>"))
    cells = rows.select("*", F.explode(F.array_union(known, following)).alias("monday"))

    monday, is_known = F.col("monday"), F.col("monday") >= F.col("since")
    carried, once = F.col("stands") & (monday == F.col("since")), ~F.col("stands")

    def total(condition: Column, value: str) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    sums = [total(when, value).alias(f"{name}_{value}") for name, when in (("carried", carried), ("once", once)) for value in "vnc"]
    table = cells.groupBy(*AD_KEY, "monday").agg(
        *sums,
        F.min(F.when(carried, F.col("at"))).alias("carried_start"), F.min(F.when(once, F.col("at"))).alias("once_start"),
        total(is_known & (monday == F.col("soonest")), "v").alias("visits_7d"),
        total(is_known & (monday == F.col("soonest")), "n").alias("applications_7d"),
        F.max(is_known & (monday <= recent_end)).alias("recent"),
        total(F.col("stands") & (monday == F.col("soonest") - week), "n").alias("next_applications"),
        F.max(F.when(F.col("stands"), F.col("at"))).alias("latest"),
    ).checkpoint()
    end = F.lit(table.agg(F.max("latest")).first()[0]).cast("bigint")
    so_far = Window.partitionBy(*AD_KEY).orderBy("monday").rowsBetween(Window.unboundedPreceding, 0)  # one row per week
    running = table.select("*", *((F.sum(f"carried_{x}").over(so_far) + F.col(f"once_{x}")).alias(x) for x in "vnc"),
                           F.least(F.min("carried_start").over(so_far), "once_start").alias("start"))
    return running.where(F.col("recent") & (monday <= end)).select(
        *AD_KEY, F.timestamp_micros("monday").alias("snapshot"), F.col("v").alias("visits"), F.col("n").alias("applications"),
        "visits_7d", "applications_7d", (ratio("c", "n") / COST_SCALE).alias("cpa"),
        ((monday - F.col("start")) / MICROS_PER_DAY).alias("age"),
        F.when(monday + week <= end, F.col("next_applications")).alias("next_applications"),
    )
