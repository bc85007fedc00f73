"""The event log as plain Python rows, for tests that compute results row by row."""

import datetime
import math

from pyspark.sql import functions as F

from adyield.operators.quality import DELIVERY_ORDER
from adyield.sources.tables import read_table

DAY = 86400 * 10**6
EPOCH = datetime.date(1970, 1, 1)


class Log:
    """The events of a folder, times in microseconds."""

    def __init__(self, spark, folder):
        events = read_table(spark, folder, "ad_events")
        times = {c: F.unix_micros(F.col(c).cast("timestamp")).alias(c) for c in ("timestamp", "ingested_at")}
        self.rows = [r.asDict() for r in events.select(*(times.get(c, F.col(c)) for c in events.columns)).collect()]

    def latest(self, before=math.inf):
        """The best delivery of each event among those that arrived before a time."""
        best = {}
        for r in self.rows:
            if r["ingested_at"] < before:
                order = [(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in DELIVERY_ORDER]
                if r["event_id"] not in best or order > best[r["event_id"]][0]:
                    best[r["event_id"]] = (order, r)
        kept = (r for _, r in best.values())
        return [r for r in kept if r["medium"] == "CPA" and r["jobid"] and r["clientid"] is not None and r["timestamp"] is not None]


def cost(r):
    return 0 if r["applicationspaid"] == 0 else r["bestcost"] or 0


def day(micros):
    return EPOCH + datetime.timedelta(micros // DAY)
