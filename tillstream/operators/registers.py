"""Register operators: scan times, idle gaps and active sessions.

A register is (store_number, register); null is a value of its own.  A gap is
a pair of consecutive scan times more than ten minutes apart; exactly ten
minutes is still active.

Scans are first reduced to ten-minute slots with their first and last scan.
No gap fits inside a slot, so gaps and sessions follow from the slots alone.
A register has at most 144 slots a day however many scans it carries, and the
reduction starts before the shuffle, so a hot register is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import MS_PER_HOUR, epoch_hour, epoch_millis

REGISTER = ["store_number", "register"]
IDLE_MS = 600_000


def scan_slot() -> Column:
    """Start of the ten-minute slot of a scan, in milliseconds since 1970."""
    ms = epoch_millis("order_time")
    return ms - F.pmod(ms, F.lit(IDLE_MS).cast("long"))


def scan_slots(tx: DataFrame) -> DataFrame:
    """Per register and ten-minute slot: first and last scan time and number of rows.

    A late scan only changes its own slot.
    """
    return (tx.groupBy(*REGISTER, scan_slot().alias("slot"))
              .agg(F.min("order_time").alias("first_scan"), F.max("order_time").alias("last_scan"),
                   F.count(F.lit(1)).alias("scans")))


def with_idle_time(slots: DataFrame) -> DataFrame:
    """Add ``idle_from``, the register's last scan before the slot, and ``idle_ms``, the time since then;
    both are null unless that is a gap."""
    before = F.lag("last_scan").over(Window.partitionBy(*REGISTER).orderBy("slot"))
    idle_ms = epoch_millis("first_scan") - epoch_millis("idle_from")
    return (slots.withColumn("idle_from", before)
                 .withColumn("idle_ms", F.when(idle_ms > IDLE_MS, idle_ms))
                 .withColumn("idle_from", F.when(F.col("idle_ms").isNotNull(), F.col("idle_from"))))


def idle_gaps(slots: DataFrame) -> DataFrame:
    """One row per gap: idle_from (the earlier scan), idle_to (the later), idle_ms."""
    return (with_idle_time(slots).where(F.col("idle_ms").isNotNull())
            .select(*REGISTER, "idle_from", F.col("first_scan").alias("idle_to"), "idle_ms"))


def sessions(slots: DataFrame) -> DataFrame:
    """One row per run of scans at most ten minutes apart: start, end, scans."""
    by_register = Window.partitionBy(*REGISTER).orderBy("slot")
    gaps_before = F.count("idle_ms").over(by_register.rowsBetween(Window.unboundedPreceding, 0))
    return (with_idle_time(slots).withColumn("session", gaps_before)
            .groupBy(*REGISTER, "session")
            .agg(F.min("first_scan").alias("session_start"), F.max("last_scan").alias("session_end"),
                 F.sum("scans").alias("scans"))
            .drop("session"))


def transitions(gaps: DataFrame) -> DataFrame:
    """Flat status changes: (idle_from, false) then (idle_to, true) per gap,
    numbered from 0 within the register in gap order."""
    entries = gaps.select(*REGISTER, "idle_from", F.inline(F.array(
        F.struct(F.col("idle_from").alias("time"), F.lit(False).alias("active"), F.lit(0).alias("_k")),
        F.struct(F.col("idle_to").alias("time"), F.lit(True).alias("active"), F.lit(1).alias("_k")))))
    w = Window.partitionBy(*REGISTER).orderBy("idle_from", "_k")
    return entries.select(*REGISTER, (F.row_number().over(w) - 1).cast("int").alias("seq"), "time", "active")


def status_lists(slots: DataFrame) -> DataFrame:
    """One row per register with its ordered list of (time, active) entries.

    Gaps are sorted as whole (idle_from, idle_to) pairs and then expanded, so
    a lone scan between two gaps gives (t, true) before (t, false).  The list
    is bounded by the number of ten-minute idle periods, not by the scans.
    """
    gap = F.when(F.col("idle_ms").isNotNull(), F.struct("idle_from", F.col("first_scan").alias("idle_to")))
    per_register = with_idle_time(slots).groupBy(*REGISTER).agg(F.sort_array(F.collect_list(gap)).alias("_gaps"))
    return per_register.select(*REGISTER, F.flatten(F.transform("_gaps", lambda g: F.array(
        F.struct(g["idle_from"].alias("time"), F.lit(False).alias("active")),
        F.struct(g["idle_to"].alias("time"), F.lit(True).alias("active"))))).alias("state"))


def scan_lists(tx: DataFrame, by_day: bool = False) -> DataFrame:
    """Every scan time of each register in ascending order, repeats kept.

    Built from (time, count) pairs so only distinct times are collected before
    the repeats are expanded.  With ``by_day`` there is one list per UTC
    ``day``, which bounds the rows; else a row holds the register's whole history.
    """
    keys = [*REGISTER, "day"] if by_day else REGISTER
    day = [F.to_date("order_time").alias("day")] if by_day else []
    times = tx.groupBy(*REGISTER, "order_time").agg(F.count(F.lit(1)).alias("scans"))
    lists = (times.select(*REGISTER, *day, "order_time", "scans").groupBy(*keys)
                  .agg(F.sort_array(F.collect_list(F.struct("order_time", "scans"))).alias("_times")))
    return lists.select(*keys, F.flatten(F.transform(
        "_times", lambda x: F.array_repeat(x["order_time"], x["scans"].cast("int")))).alias("scan_times"))


def peak_active(sessions: DataFrame) -> DataFrame:
    """Per store and hour with an active register: the most registers active at one instant, and the first such instant.

    A register is active from the start of a session to its end, both included.  Sessions are cut at full hours, so each
    hour of a store is swept on its own; what goes on into the next hour starts there again.  A register has at most
    seven pieces in an hour, however many scans it carries.
    """
    hours = F.sequence(epoch_hour("session_start"), epoch_hour("session_end"))
    pieces = sessions.select("store_number", "session_start", "session_end", F.explode(hours).alias("epoch_hour"))
    begin = F.greatest("session_start", F.timestamp_millis(F.col("epoch_hour") * MS_PER_HOUR))
    goes_on = F.col("epoch_hour") < epoch_hour("session_end")
    changes = F.array(F.struct(begin.alias("time"), F.lit(1).alias("change")),
                      F.struct(F.when(~goes_on, F.col("session_end")).alias("time"), F.lit(-1).alias("change")))
    events = pieces.select("store_number", "epoch_hour", F.inline(changes)).where(F.col("time").isNotNull())
    # Starts come before ends at the same instant, as both instants are active.
    by_time = Window.partitionBy("store_number", "epoch_hour").orderBy("time", F.col("change").desc())
    active = events.withColumn("active", F.sum("change").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    first = Window.partitionBy("store_number", "epoch_hour").orderBy(F.col("active").desc(), "time")
    return (active.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
            .select("store_number", "epoch_hour", F.col("active").alias("peak_registers"), F.col("time").alias("peak_time")))
