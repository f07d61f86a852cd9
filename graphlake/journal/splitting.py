"""Partition a journal with mixed-topic files by topic, so that it is scanned only once."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphlake.journal.bounds import Bounds
from graphlake.model import OBJECT_TYPES
from graphlake.sources.journal import Journal
from graphlake.storage.scratch import ScratchTable, store

logger = logging.getLogger(__name__)

# With fewer topics, writing the partitioned copy costs about as much as the scans it saves.
MIN_SPLIT_TOPICS = 4

_MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def split_by_topic(
    journal: Journal, bounds: Bounds, sensitive_root: str | None
) -> Iterator[Callable[[str], DataFrame]]:
    """Yield a function that reads one topic's messages within the bounds without scanning the rest.

    The raw messages are copied, without a shuffle, to a scratch table that is partitioned by topic
    and dropped on exit. Raw values are only ever stored under ``sensitive_root``. If it is unset,
    or the copy is not worthwhile or fails, each topic is read directly from the journal.
    """
    scratch_table = None
    if (
        sensitive_root is not None
        and sum(map(bool, bounds.ranges.values())) >= MIN_SPLIT_TOPICS
    ):
        try:
            messages = journal.read(bounds)
            if _has_mixed_topic_files(messages):
                scratch_table = _write_partitioned_by_topic(messages, sensitive_root)
        except (PySparkException, Py4JJavaError) as error:
            # An unreadable topic must not block the others. It will fail again when read on its own.
            logger.warning(
                "Splitting failed (%s); reading topics one by one", type(error).__name__
            )
    if scratch_table is None:
        yield lambda topic: journal.read(bounds.only([topic]))
        return
    try:
        yield lambda topic: scratch_table.frame.where(col("topic") == topic)
    finally:
        scratch_table.drop()


def _has_mixed_topic_files(messages: DataFrame) -> bool:
    """Return whether any input file is outside a topic partition. Kafka has no input files."""
    return any("/topic=" not in path for path in messages.inputFiles())


def _write_partitioned_by_topic(messages: DataFrame, root: str) -> ScratchTable:
    """Write messages partitioned by topic, with one open writer per topic to avoid a task sort."""
    conf = messages.sparkSession.conf
    previous_max_writers = conf.get(_MAX_OPEN_WRITERS_CONF)
    conf.set(_MAX_OPEN_WRITERS_CONF, len(OBJECT_TYPES) + 1)
    try:
        return store(messages, under=root, partition_by=["topic"])
    finally:
        conf.set(_MAX_OPEN_WRITERS_CONF, previous_max_writers)
