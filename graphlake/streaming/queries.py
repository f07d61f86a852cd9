"""Entry points that run the streaming jobs on the journal in a directory of Parquet tables.

Each job writes to ``output``, or to a new directory under the shared checkpoint directory. When
called again with the same ``output``, it resumes from its checkpoint and processes new messages.
"""

from pyspark.sql import DataFrame, SparkSession

from graphlake.functions.binary import to_display_types
from graphlake.plans.export import ExportSettings
from graphlake.sources.journal import FileJournal
from graphlake.sources.lists import read_named_list
from graphlake.sources.tables import read_table
from graphlake.storage import files
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import new_scratch_path
from graphlake.streaming import views
from graphlake.streaming.export import StreamExport


def stream_export_drain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming export in both formats and return the exported messages."""
    settings = ExportSettings.under(
        output or new_scratch_path(spark, "stream_export"), "stream"
    )
    journal = _journal(spark, data_dir)
    job = StreamExport(journal, settings, read_named_list(spark, data_dir, "masked"))
    job.drain(journal.stream())
    return job.exported().select(
        "topic", "partition_id", "msg_key", "log_offset", "relation_rows"
    )


def stream_latest_visit_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest visit status per origin, from the dataset and the status stream."""
    view = views.LatestVisitStatus(
        _folder(spark, "latest_status", output),
        read_table(spark, data_dir, "visit_statuses"),
        read_named_list(spark, data_dir, "masked"),
    )
    return _drain_and_read(view, data_dir)


def stream_person_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the person table, stored in the sensitive directory ``output``."""
    sensitive_folder = _folder(spark, "sensitive_persons", output)
    view = views.PersonTable(
        sensitive_folder, read_named_list(spark, data_dir, "masked")
    )
    return to_display_types(_drain_and_read(view, data_dir))


def stream_edge_type_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return running edge counts by source and destination node type."""
    folder = _folder(spark, "edge_counts", output)
    return _drain_and_read(
        views.EdgeTypeCounts(folder, read_named_list(spark, data_dir, "masked")),
        data_dir,
    )


def stream_daily_visit_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count visits by day and status, attributing late messages to their event date."""
    return _drain_and_read(
        views.DailyVisitOutcomes(_folder(spark, "daily_outcomes", output)), data_dir
    )


def stream_visit_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each announced visit with its completion time, including unfinished visits."""
    return _drain_and_read(
        views.VisitCompletion(_folder(spark, "visit_completion", output)), data_dir
    )


def _journal(spark: SparkSession, data_dir: str) -> FileJournal:
    return FileJournal(spark, files.join(data_dir, "journal_messages.parquet"))


def _folder(spark: SparkSession, job_name: str, output: str | None) -> OutputFolder:
    return OutputFolder.for_job(spark, job_name, output)


def _drain_and_read(view: views.StreamView, data_dir: str) -> DataFrame:
    view.drain(_journal(view.folder.spark, data_dir).stream())
    return view.current()
