"""Measure an operator's shuffle write volume."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffled(spark):
    """Yield an object whose ``bytes`` is set on exit to the shuffle bytes written in the block."""

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    bytes_before = get_shuffle_write_bytes()
    yield metrics
    metrics.bytes = get_shuffle_write_bytes() - bytes_before
