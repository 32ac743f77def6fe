"""Greedy rate limiting of time-ordered events, without gathering a key's history.

Per key, events are taken in (time, id) order; the first notifies, and a later
event notifies when it comes at least ``limit`` seconds after the key's last
notification; the others are suppressed.

1. Each event learns its successor, the first event at least ``limit`` after
   it, from a backward scan split into hours (:mod:`houndstar.operators.sequence`).
2. An event that comes at least ``limit`` after the event before it always
   notifies. From these starts, links to successors are followed with joins,
   doubling the reach of the links each time, so the number of joins grows with
   the logarithm of the longest burst.
3. The events between a notification and its successor are the suppressed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houndstar.operators.sequence import with_last_marked, with_position, with_previous
from houndstar.session import freeze

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _with_successors(events: DataFrame, key: str) -> DataFrame:
    """Add ``next``: position and ``starts`` flag of the first event at least ``span`` microseconds later."""
    mark = F.struct("position", "starts")
    scanned = events.withColumn("entry", F.explode(F.array(
        # Going back in time, an event comes before the searches that end at its time.
        F.struct((-F.col("us")).alias("back"), F.lit(0).alias("search"), (-F.col("position")).alias("nth")),
        F.struct((-F.col("us") - F.col("span")).alias("back"), F.lit(1).alias("search"), F.lit(0).cast("long").alias("nth")))))
    scanned = scanned.select("*", "entry.*", F.floor(F.col("entry.back") / HOUR).alias("hour")).drop("entry")
    found = with_last_marked(scanned, [key], ["back", "search", "nth"], "hour", F.when(F.col("search") == 0, mark), "next")
    return found.where("search = 1").drop("back", "search", "nth", "hour")


def rate_limit(events: DataFrame, key: str, time: str, ident: str, limit: str) -> DataFrame:
    """(key, id, time, suppressed) for every notification.

    Events with a limit of 0 or less all notify. Keys and times must not be null.
    """
    order = [time, ident]
    timed = freeze(events.select(key, *order, F.unix_micros(time).alias("us"), (F.col(limit) * SECOND).alias("span"),
                                 F.floor(F.unix_micros(time) / HOUR).alias("block")))
    placed = with_previous(with_position(timed, [key], order, "block"), [key], order, "block", ["us"])
    starts = F.col("prev_us").isNull() | (F.col("us") - F.col("prev_us") >= F.col("span"))
    placed = freeze(placed.withColumn("starts", starts).drop("block", "prev_us"))
    linked = freeze(_with_successors(placed, key))
    reached = linked.where("starts").select(key, "position")
    links = linked.where("NOT next.starts").select(key, "position", F.col("next.position").alias("to"))
    while not links.isEmpty():
        onward = reached.join(links, [key, "position"]).select(key, F.col("to").alias("position"))
        reached = freeze(reached.union(onward))
        further = links.select(key, F.col("position").alias("to"), F.col("to").alias("end"))
        links = freeze(links.join(further, [key, "to"]).select(key, "position", F.col("end").alias("to")))
    totals = placed.groupBy(key).agg(F.max("position").alias("total"))
    # Without a limit, an event's search finds the event itself or one of the same time.
    until = F.when(F.col("span") <= 0, F.col("position") + 1).otherwise(F.coalesce("next.position", F.col("total") + 1))
    notes = linked.join(reached, [key, "position"], "left_semi").join(totals, key)
    return notes.select(key, ident, time, (until - F.col("position") - 1).cast("bigint").alias("suppressed"))
