"""Collect shuffle metrics for a block of code from its Spark event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle records written per stage, maximum records read by one task, and total bytes written."""

    written: list[int] = field(default_factory=list)
    most_read: int = 0
    bytes_written: int = 0


@contextmanager
def measured_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield a ``ShuffleMetrics`` that is populated when the block exits."""
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    shuffle_metrics = ShuffleMetrics()
    records_by_stage = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield shuffle_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open("rb") as event_log:
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                if task_metrics := event.get("Task Metrics"):
                    records_written = task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    records_read = task_metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    bytes_written = task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]
                    shuffle_metrics.bytes_written += bytes_written
                    records_by_stage[event["Stage ID"]] += records_written
                    shuffle_metrics.most_read = max(
                        shuffle_metrics.most_read, records_read
                    )
    shuffle_metrics.written += records_by_stage.values()
