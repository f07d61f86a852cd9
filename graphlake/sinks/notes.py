"""Release and commit notes as JSON Lines, implemented as an example of a user-defined format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, when

from graphlake.sinks.formats import FAILURE_COLUMN, ExportFormat, register_format
from graphlake.storage.output import OutputFolder


@register_format
class NotesFormat(ExportFormat):
    """Writes ``id`` and ``message`` as one line per object. Invalid UTF-8 is recorded as a failure."""

    name = "notes"
    object_types = ("release", "revision")
    schema = "id string, message string"

    def encode(self, object_type: str, objects_df: DataFrame) -> DataFrame:
        message = col("message").cast("string")
        failure = when(~is_valid_utf8(message), "the message is not valid UTF-8")
        return objects_df.withColumns({"message": message, FAILURE_COLUMN: failure})

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        writer = objects_df.select("id", "message").write.format("json")
        folder.save(writer.option("ignoreNullFields", False), self.name, object_type)
