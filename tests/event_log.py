"""Capture the executed plans and task metrics of a code block from the Spark event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class ExecutionMetrics:
    """The final physical plan of each SQL execution, plus task input, shuffle and memory metrics."""

    plans: dict[int, dict] = field(default_factory=dict)
    shuffled_rows: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )
    peak_memory: list[int] = field(default_factory=list)
    rows_read: int = 0
    shuffled_bytes: int = 0

    def nodes(self, prefix):
        """Return plan nodes whose name starts with ``prefix``, counting reused exchanges once."""
        return [
            node
            for plan in self.plans.values()
            for node in find_plan_nodes(plan, prefix)
        ]

    def scanned_locations(self):
        return [node["metadata"]["Location"] for node in self.nodes("Scan parquet")]


def find_plan_nodes(node, prefix):
    if node["nodeName"].startswith(prefix):
        yield node
    if node["nodeName"] != "ReusedExchange":
        for child in node["children"]:
            yield from find_plan_nodes(child, prefix)


@contextmanager
def recording(spark, folder):
    """Log Spark events to an empty directory and yield ``ExecutionMetrics``, populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    spark_conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        spark_conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
        elif "Task Metrics" in event:
            shuffle_records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.shuffled_rows[event["Stage ID"]].append(shuffle_records_read)
            metrics.peak_memory.append(event["Task Metrics"]["Peak Execution Memory"])
            metrics.rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            shuffle_bytes_written = event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.shuffled_bytes += shuffle_bytes_written
