"""What running jobs used, from Spark's event log."""

import json
import os
import tempfile
from contextlib import contextmanager


@contextmanager
def task_memory(spark):
    """Yields a list that gets the execution memory of each task, in bytes."""
    folder, found = tempfile.mkdtemp(prefix="feedlens-test-events-"), []
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.rolling.enabled", "false").set("spark.eventLog.compress", "false")
    place = jvm.java.io.File(folder).toURI()
    log = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), place, conf, context.hadoopConfiguration()
    )
    log.start()
    context.addSparkListener(log)
    try:
        yield found
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(log)
        log.stop()
    with open(os.path.join(folder, "tasks")) as lines:
        events = [json.loads(line) for line in lines]
    found += [e["Task Metrics"]["Peak Execution Memory"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
