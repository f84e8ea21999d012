"""Posting outbox notifications to a chat webhook and logging every outcome.

Delivery is partition-parallel: each partition opens one transport and
posts its rows in turn. Every post, successful or not, becomes a log row
shaped like the delivery log (``attempt_id, topic, partition, offset,
attempt, attempted_at, status_code, error``). A record already posted with
status 200 is never posted again; a failed one is retried with the next
attempt number on the next run.

Delivery is at-least-once: if a task is lost after posting but before its
outcome is written, the retried task posts again. Transports receive the
record's (topic, partition, offset) so a receiver can drop repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SCHEMA = ("attempt_id long, topic string, partition int, offset long, attempt int, "
              "attempted_at timestamp, status_code int, error string")
LOG_COLUMNS = ("attempt_id", "topic", "partition", "offset", "attempt", "attempted_at", "status_code", "error")

# A transport posts one JSON body and returns (status code or None, error text or None).
Transport = Callable[[str, tuple], tuple]


def simulated_transport() -> Transport:
    """Posts nothing and reports so; used when no webhook is configured."""
    def post(payload: str, record: tuple) -> tuple:
        return None, "not sent: no webhook configured"
    return post


def webhook_request(url: str, payload: str, record: tuple):
    """The POST of one JSON body, keyed by the record's (topic, partition, offset).

    The ``Idempotency-Key`` header is the same on every attempt for a
    record, so a receiver that honours it drops the repeat a retried task
    may post.
    """
    import urllib.request
    topic, partition, offset = record
    return urllib.request.Request(url, data=payload.encode("utf-8"), method="POST",
                                  headers={"Content-Type": "application/json",
                                           "Idempotency-Key": f"{topic}/{partition}/{offset}"})


def webhook_transport_factory(url: str, timeout_s: float = 10.0) -> Callable[[], Transport]:
    """A factory of HTTP transports posting JSON bodies to ``url``.

    Status 200 is a success; any other status is logged with its code, and
    a connection failure is logged with no code and the error text.
    """
    def make() -> Transport:
        import urllib.error
        import urllib.request

        def post(payload: str, record: tuple) -> tuple:
            request = webhook_request(url, payload, record)
            try:
                with urllib.request.urlopen(request, timeout=timeout_s) as response:
                    code = response.status
                    return code, None if code == 200 else f"HTTP {code}"
            except urllib.error.HTTPError as exc:
                return exc.code, f"HTTP {exc.code}"
            except (urllib.error.URLError, OSError) as exc:
                return None, str(exc)
        return post
    return make


def pending_posts(outbox: DataFrame, log: DataFrame | None) -> DataFrame:
    """Outbox rows without a successful post, with the attempt number they would get."""
    if log is None:
        return outbox.withColumn("attempt", F.lit(1))
    keys = ["topic", "partition", "offset"]
    history = log.groupBy(*keys).agg(
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("_delivered"),
        F.max("attempt").alias("_last"))
    joined = outbox.join(history, keys, "left")
    return (joined.filter(~F.coalesce(F.col("_delivered"), F.lit(False)))
            .withColumn("attempt", (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("int"))
            .drop("_delivered", "_last"))


def _poster(make_transport: Callable[[], Transport]):
    def post_partition(batches):
        from datetime import datetime, timezone

        import pandas as pd
        transport = make_transport()
        for pdf in batches:
            codes, errors, times = [], [], []
            for payload, topic, part, off in zip(pdf["payload"], pdf["topic"], pdf["partition"], pdf["offset"]):
                code, error = transport(payload, (topic, part, off))
                codes.append(code)
                errors.append(error)
                times.append(datetime.now(timezone.utc))
            yield pd.DataFrame({
                "attempt_id": pdf["attempt_id"], "topic": pdf["topic"], "partition": pdf["partition"],
                "offset": pdf["offset"], "attempt": pdf["attempt"], "attempted_at": pd.to_datetime(times, utc=True),
                "status_code": pd.array(codes, dtype="Int32"), "error": errors})
    return post_partition


def deliver(outbox: DataFrame, log: DataFrame | None,
            make_transport: Callable[[], Transport] = simulated_transport) -> DataFrame:
    """The outcome rows of posting every pending outbox row once (lazy).

    Run exactly one action on the result (for example an append to the
    log); every further action would post again.
    """
    run = uuid.uuid4().hex
    pending = pending_posts(outbox, log).withColumn(
        "attempt_id", F.xxhash64(F.lit(run), "topic", "partition", "offset").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    return pending.select("attempt_id", "topic", "partition", "offset", "attempt", "payload") \
        .mapInPandas(_poster(make_transport), LOG_SCHEMA)


def deliver_and_log(outbox: DataFrame, log_path: str, log: DataFrame | None,
                    make_transport: Callable[[], Transport] = simulated_transport) -> None:
    """Post pending notifications and append every outcome to the log at ``log_path``."""
    deliver(outbox, log, make_transport).write.mode("append").parquet(log_path)
