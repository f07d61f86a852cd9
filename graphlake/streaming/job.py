"""Base class for streaming jobs, with checkpointing and ``availableNow`` execution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from graphlake.storage.output import STATE_FOLDER, OutputFolder
from graphlake.storage.scratch import scratch_scope


def compute_mask_fingerprint(mask_list_df: DataFrame | None) -> str:
    """Hash the distinct lines of a mask list, to detect when lines are added or removed."""
    if mask_list_df is None:
        return "0"
    (fingerprint,) = (
        mask_list_df.distinct().agg(F.hex(bit_xor(xxhash64("line")))).first()
    )
    return fingerprint or "0"


class StreamJob(ABC):
    """Processes journal messages in micro-batches and checkpoints to its output directory."""

    object_types: Sequence[str]

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    @abstractmethod
    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Batch ids start at 0, and the latest batch may be replayed."""

    def start(self, messages_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint with a trigger such as ``processingTime="1 hour"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.folder.spark):
                self.process(batch_df, batch_id)

        return (
            messages_df.where(col("topic").isin(*self.object_types))
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.folder.path(STATE_FOLDER, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def drain(self, messages_df: DataFrame) -> None:
        """Process all messages available since the last checkpoint, then stop."""
        self.start(messages_df, availableNow=True).awaitTermination()
