"""Alerts that are raised once: when nothing that is still to come can change them.

Broker partitions are read at different speeds, so the newest record says
little about what is complete. These jobs remember how far each partition has
been read. Up to the earliest of those times everything is known, and what
was due between the last such time and this one is judged now. Each
micro-batch writes its alerts, and what it carries on, to folders of its own: a
batch that is replayed after a failure rewrites them, so no alert is lost or
raised twice.

A stored log that ends is never read past its last record. The functions that
read alerts therefore take the time up to which it is complete, and add what
is due by then.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from stride.operators.changes import created_events
from stride.rules import DEFAULT_RULES, SchemeRules

CLOCK = "partition int, read_until timestamp"

MILESTONE = "employee_id long, reached_at timestamp, partition int, offset long"
EARLIEST = "employee_id long, earliest array<struct<timestamp: timestamp, partition: int, offset: long>>"

REMINDER = "employee_id long, last_created_at timestamp, due_at timestamp"
SPELL = "employee_id long, first timestamp, last timestamp"

OVERDUE = "partition int, offset long, created_at timestamp, failed_attempts long"
ATTEMPTS = "array<struct<attempt_id: long, attempted_at: timestamp, status_code: int>>"
WAITING = f"topic string, partition int, offset long, created_at timestamp, attempts {ATTEMPTS}"

#: The delivery log counts as one more partition.
LOG_PARTITION = -1


class PerBatch:
    """A table with a folder for each micro-batch."""

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema = path.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def all(self, spark: SparkSession) -> DataFrame:
        """The rows of every batch, with its ``batch_id``."""
        try:
            return spark.read.schema(f"{self.schema}, batch_id long").parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], f"{self.schema}, batch_id long")

    def of(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The rows of one batch; none before the first one."""
        return self.all(spark).where(F.col("batch_id") == (-1 if batch_id is None else batch_id)).drop("batch_id")

    def last(self, spark: SparkSession) -> DataFrame:
        """The rows of the newest batch."""
        return self.of(spark, self.all(spark).agg(F.max("batch_id")).first()[0])


class AlertJob:
    """An alert table with what its job carries from batch to batch: the state, and how far each partition was read.

    ``partitions`` is how many partitions the topic has: until each one has
    been read, nothing is complete.
    """

    def __init__(self, path: str, alert: str, state: str, partitions: int) -> None:
        self.alerts, self.state = PerBatch(f"{path}/alerts", alert), PerBatch(f"{path}/state", state)
        self.clock, self.partitions = PerBatch(f"{path}/clock", CLOCK), partitions

    def advance(self, seen: DataFrame, batch_id: int) -> tuple[datetime | None, datetime | None]:
        """Note how far ``seen`` (``partition``, ``timestamp``) reaches; the complete time before this batch and after it."""
        spark = seen.sparkSession
        before = self.clock.of(spark, batch_id - 1)
        fresh = seen.groupBy("partition").agg(F.max("timestamp").alias("read_until"))
        self.clock.write(before.unionByName(fresh).groupBy("partition").agg(F.max("read_until").alias("read_until")), batch_id)
        return self.complete_until(before), self.complete_until(self.clock.of(spark, batch_id))

    def complete_until(self, clock: DataFrame) -> datetime | None:
        known = clock.agg(F.count("*").alias("partitions"), F.min("read_until").alias("until")).first()
        return known["until"] if known["partitions"] >= self.partitions else None

    def start(self, raw: DataFrame, step, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
        writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _between(moment: Column, after: datetime | None, before: datetime | None) -> Column:
    """Whether a moment became complete: records with the very time of the last one may still follow."""
    if before is None:
        return F.lit(False)
    return (moment < F.lit(before)) & (F.lit(True) if after is None else moment >= F.lit(after))


def _of_topic(batch: DataFrame, rules: SchemeRules) -> DataFrame:
    return batch.where(F.col("topic") == rules.activity_topic)


# An employee's 15th activity on the stream.

def milestone_job(path: str, partitions: int) -> AlertJob:
    return AlertJob(path, MILESTONE, EARLIEST, partitions)


def _reached(earliest: DataFrame, count: int) -> DataFrame:
    hit = F.get("earliest", F.lit(count - 1))
    return (earliest.select("employee_id", hit.alias("hit")).where("hit is not null")
            .select("employee_id", F.col("hit.timestamp").alias("reached_at"), "hit.partition", "hit.offset"))


def start_milestones(raw: DataFrame, job: AlertJob, checkpoint: str, rules: SchemeRules = DEFAULT_RULES,
                     available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Alert once per employee whose created records reach the wellness threshold.

    The state holds each employee's earliest records by (broker time,
    partition, offset), as many as the threshold, whatever the order in which
    they arrive.
    """
    count = rules.activity_threshold

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = job.advance(_of_topic(batch, rules), batch_id)
        in_order = Window.partitionBy("employee_id").orderBy("timestamp", "partition", "offset")
        # A rank filter is applied before the shuffle too, so a very active employee sends few rows.
        first = (created_events(batch, rules).select("employee_id", "timestamp", "partition", "offset")
                 .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= count))
        fresh = first.groupBy("employee_id").agg(F.collect_list(F.struct("timestamp", "partition", "offset")).alias("earliest"))
        merged = (job.state.of(spark, batch_id - 1).unionByName(fresh).groupBy("employee_id")
                  .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("earliest")))), 1, count).alias("earliest")))
        job.state.write(merged, batch_id)
        reached = _reached(job.state.of(spark, batch_id), count)
        job.alerts.write(reached.where(_between(F.col("reached_at"), before, after)), batch_id)

    return job.start(raw, step, checkpoint, available_now, interval)


def milestones(spark: SparkSession, job: AlertJob, complete: bool = False, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The alerts raised so far; with ``complete``, also those that only later records could have changed."""
    raised = job.alerts.all(spark).drop("batch_id")
    if not complete:
        return raised
    rest = _reached(job.state.last(spark), rules.activity_threshold)
    return raised.unionByName(rest.join(raised.select("employee_id"), "employee_id", "left_anti"))


# Employees who have stopped.

def reminder_job(path: str, partitions: int) -> AlertJob:
    return AlertJob(path, REMINDER, SPELL, partitions)


def _spells(spells: DataFrame, pause: timedelta) -> DataFrame:
    """Times of activity (``first`` to ``last``) joined if no more than ``pause`` lies between them."""
    earlier = Window.partitionBy("employee_id").orderBy("first", "last")
    before = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("first") > before + F.lit(pause))
    numbered = spells.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("employee_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def _due(spells: DataFrame, pause: timedelta) -> DataFrame:
    return spells.select("employee_id", F.col("last").alias("last_created_at"), (F.col("last") + F.lit(pause)).alias("due_at"))


def start_reminders(raw: DataFrame, job: AlertJob, checkpoint: str, pause: timedelta = timedelta(days=28),
                    rules: SchemeRules = DEFAULT_RULES, available_now: bool = False, interval: str = "1 hour") -> StreamingQuery:
    """Remind each employee once when no created record has come for ``pause`` after the last one.

    The state holds spells of activity, not records: an employee has one, or
    a second one while the end of the first is not yet due. ``pause`` is a day
    or more.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = job.advance(_of_topic(batch, rules), batch_id)
        # Records of one day are one spell before they are shuffled, so a very active employee sends few rows.
        fresh = (created_events(batch, rules).groupBy("employee_id", F.to_date("timestamp"))
                 .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).select("employee_id", "first", "last"))
        spells = _spells(job.state.of(spark, batch_id - 1).unionByName(fresh), pause).checkpoint()
        due = _due(spells, pause)
        job.alerts.write(due.where(_between(F.col("due_at"), before, after)), batch_id)
        job.state.write(spells if after is None else spells.where(F.col("last") + F.lit(pause) >= F.lit(after)), batch_id)

    return job.start(raw, step, checkpoint, available_now, interval)


def reminders(spark: SparkSession, job: AlertJob, complete_until: datetime | None = None, pause: timedelta = timedelta(days=28)) -> DataFrame:
    """The reminders sent so far, and those due when the log is complete up to ``complete_until``."""
    sent = job.alerts.all(spark).drop("batch_id")
    if complete_until is None:
        return sent
    return sent.unionByName(_due(job.state.last(spark), pause).where(F.col("due_at") <= F.lit(complete_until)))


# Notifications that were not delivered in time.

def overdue_job(path: str, partitions: int) -> AlertJob:
    return AlertJob(path, OVERDUE, WAITING, partitions + 1)


def _late(waiting: DataFrame, patience: timedelta) -> DataFrame:
    """Waiting records without a successful attempt in time, and ``due_at``."""
    due = F.col("created_at") + F.lit(patience)
    within = F.filter("attempts", lambda a: a["attempted_at"].between(F.col("created_at"), due))
    return (waiting.where("created_at is not null").withColumn("within", within).where(~F.exists("within", lambda a: F.coalesce(a["status_code"] == 200, F.lit(False))))
            .select("partition", "offset", "created_at", F.size(F.array_distinct("within.attempt_id")).cast("long").alias("failed_attempts"), due.alias("due_at")))


def start_overdue(raw: DataFrame, attempts: DataFrame, job: AlertJob, checkpoint: str, patience: timedelta = timedelta(hours=1),
                  rules: SchemeRules = DEFAULT_RULES, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Alert once for each created record that no attempt delivered within ``patience``.

    ``raw`` and ``attempts`` are streams of change records and of the delivery
    log, which may run ahead of each other. A record, and what was logged for
    it, is forgotten when its time is judged.
    """
    key = ["topic", "partition", "offset"]
    columns = ["attempt_id", "attempted_at", "status_code"]
    records = raw.select(*key, "timestamp", "value", "key", *[F.lit(None).cast(attempts.schema[c].dataType).alias(c) for c in columns])
    log = attempts.select(*key, F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("binary").alias("value"),
                          F.lit(None).cast("binary").alias("key"), *columns)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logged, changed = batch.where("attempted_at is not null"), batch.where("attempted_at is null")
        before, after = job.advance(_of_topic(changed, rules).select("partition", "timestamp").unionByName(
            logged.select(F.lit(LOG_PARTITION).alias("partition"), F.col("attempted_at").alias("timestamp"))), batch_id)
        none = F.array().cast(ATTEMPTS)
        fresh = created_events(changed, rules).select(*key, F.col("timestamp").alias("created_at"), none.alias("attempts")).unionByName(
            logged.select(*key, F.lit(None).cast("timestamp").alias("created_at"), F.array(F.struct(
                "attempt_id", "attempted_at", F.col("status_code").cast("int").alias("status_code"))).cast(ATTEMPTS).alias("attempts")))
        waiting = (job.state.of(spark, batch_id - 1).unionByName(fresh).groupBy(*key)
                   .agg(F.max("created_at").alias("created_at"), F.array_distinct(F.flatten(F.collect_list("attempts"))).alias("attempts")).checkpoint())
        job.alerts.write(_late(waiting, patience).where(_between(F.col("due_at"), before, after)).drop("due_at"), batch_id)
        # An attempt follows its record, so one that is complete without a record belongs to a record judged before.
        ends = F.coalesce(F.col("created_at") + F.lit(patience), F.array_max("attempts.attempted_at"))
        job.state.write(waiting if after is None else waiting.where(ends >= F.lit(after)), batch_id)

    return job.start(records.unionByName(log), step, checkpoint, available_now, interval)


def overdue(spark: SparkSession, job: AlertJob, complete_until: datetime | None = None, patience: timedelta = timedelta(hours=1)) -> DataFrame:
    """The alerts raised so far, and those due when both logs are complete up to ``complete_until``."""
    raised = job.alerts.all(spark).drop("batch_id")
    if complete_until is None:
        return raised
    rest = _late(job.state.last(spark), patience).where(F.col("due_at") <= F.lit(complete_until))
    return raised.unionByName(rest.drop("due_at"))
