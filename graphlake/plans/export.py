"""Export a dataset by replaying a journal between fixed offsets.

The output folder contains one subfolder per format, plus ``meta/``. The sensitive folder contains
all personally identifiable data: the person table and the raw values of quarantined messages.
"""

import logging
import socket
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlake import __version__
from graphlake.functions.branches import without_reviews
from graphlake.functions.ids import is_node_id, get_node_prefix
from graphlake.journal.bounds import Bounds, validate_margin, plan_bounds
from graphlake.journal.persons import PERSON_TYPES
from graphlake.journal.rows import attach_blob_data
from graphlake.journal.screening import MaskList, validate_messages
from graphlake.journal.splitting import split_by_topic
from graphlake.journal.staging import PERSON_SECTION, QUARANTINE_SECTION, stage
from graphlake.model import INPUT_TABLES, OBJECT_TYPES, PERSON_TABLE, resolve_types
from graphlake.operators.frames import can_broadcast, create_local_df
from graphlake.operators.joins import lookup_join
from graphlake.plans.manifest import (
    manifest_covers,
    read_manifest,
    invalidate_manifest,
    write_manifest,
)
from graphlake.session import run_concurrently
from graphlake.sinks.formats import ExportFormat, resolve_formats, write_formats
from graphlake.sinks.orc import orc_writer, write_persons, write_quarantine
from graphlake.sources.journal import Journal
from graphlake.storage import files
from graphlake.storage.output import STATE_FOLDER, OutputFolder
from graphlake.storage.scratch import materialize

logger = logging.getLogger(__name__)

COMMITTED_OFFSETS_PATH = "meta/committed_offsets.json"
MISSING_BLOBS_FOLDER = "reports/missing_blobs"
_NAMES_FOLDER = f"{STATE_FOLDER}/names"


@dataclass(frozen=True)
class ExportSettings:
    """Export configuration, validated on construction before anything is written."""

    export_id: str
    output: str
    sensitive_output: str | None = None
    object_types: Sequence[str] = OBJECT_TYPES
    excluded_types: Sequence[str] = ()
    formats: Sequence[str | ExportFormat] = ("orc", "edges")
    margin: float | None = None
    drop_review_branches: bool = False
    with_data: bool = False
    with_persons: bool = True

    def __post_init__(self) -> None:
        if not self.chosen_types:
            raise ValueError("No object type is left to export")
        if not resolve_formats(self.formats) and not self.person_types:
            raise ValueError("There is neither a format nor a person table to write")
        validate_margin(self.margin)

    @classmethod
    def under(cls, root: str, export_id: str, **options) -> Self:
        """Create settings that write to ``<root>/dataset`` and ``<root>/sensitive``."""
        return cls(
            export_id,
            files.join(root, "dataset"),
            files.join(root, "sensitive"),
            **options,
        )

    @property
    def chosen_types(self) -> tuple[str, ...]:
        """The object types to export after exclusions, with referencing types first."""
        return resolve_types(self.object_types, self.excluded_types)

    @property
    def person_types(self) -> tuple[str, ...]:
        """The source types of the person table, or an empty tuple if that table is disabled."""
        if self.sensitive_output is None or not self.with_persons:
            return ()
        return tuple(name for name in self.chosen_types if name in PERSON_TYPES)


class ExportWriter:
    """Writes staged objects according to the settings. Shared by batch and streaming exports."""

    def __init__(
        self,
        spark: SparkSession,
        settings: ExportSettings,
        masked: DataFrame | None,
        blobs: DataFrame | None,
    ):
        if settings.with_data and blobs is None:
            raise ValueError("An export with data needs a blob store")
        sensitive_root = settings.sensitive_output
        if sensitive_root is not None and files.is_within(
            spark, sensitive_root, settings.output
        ):
            raise ValueError("The sensitive folder must lie outside the output folder")
        if masked is None:
            logger.warning(
                "Export %s has no mask list, so it is unmasked", settings.export_id
            )
        elif invalid_count := masked.where(~is_node_id("line")).count():
            logger.warning(
                "%d mask lines are no %s ids, and hide nothing",
                invalid_count,
                get_node_prefix(),
            )
        self._settings, self._blobs = settings, blobs
        self._formats = resolve_formats(settings.formats)
        self._format_names = sorted(fmt.name for fmt in self._formats)
        self.folder = OutputFolder.claim(spark, settings.output, settings.export_id)
        self.sensitive = None
        if sensitive_root is not None:
            self.sensitive = OutputFolder.claim(
                spark, sensitive_root, settings.export_id
            )

    @property
    def quarantine_folder(self) -> OutputFolder:
        """The destination for rejected messages.

        Without a sensitive folder, they are written to the output folder without their raw values.
        """
        return self.sensitive or self.folder

    def is_satisfied_by(self, manifest: dict | None) -> bool:
        """Return whether the manifest covers everything the settings require."""
        return manifest_covers(
            manifest, self._settings.chosen_types, self._format_names
        ) and (manifest["privileged"] or not self._settings.person_types)

    def start(self) -> str:
        """Persist the settings and return the start time of the first run.

        Raises ``ValueError`` if the export is restarted with different settings.
        """
        settings = self._settings
        options = {
            "object_types": list(settings.chosen_types),
            "formats": self._format_names,
            "drop_review_branches": settings.drop_review_branches,
            "with_data": settings.with_data,
            "with_persons": bool(settings.person_types),
        }
        first_run = self.folder.once(
            "start", lambda: {"started_at": _utc_now_iso(), "options": options}
        )
        if first_run["options"] != options:
            raise ValueError(
                f"Export {settings.export_id} was started with {first_run['options']}"
            )
        return first_run["started_at"]

    def sections_of(self, object_type: str) -> list[str]:
        """Return the sections to stage for a type. Objects are staged only if a format uses them."""
        sections = [QUARANTINE_SECTION]
        if any(object_type in fmt.object_types for fmt in self._formats):
            sections.append(object_type)
        if object_type in self._settings.person_types:
            sections.append(PERSON_SECTION)
        return sections

    def write_objects(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        """Write one type's repaired objects in every format."""
        if object_type == "snapshot" and self._settings.drop_review_branches:
            objects_df = objects_df.withColumn(
                "branches", without_reviews(col("branches"))
            )
        if object_type == "content" and self._settings.with_data:
            hashes_df = objects_df.select("sha1", "sha1_git")
            missing_df = lookup_join(
                hashes_df, self._blobs.select("sha1"), ["sha1"], "anti"
            )
            folder.save(orc_writer(missing_df), MISSING_BLOBS_FOLDER)
            objects_df = attach_blob_data(objects_df, self._blobs)
        write_formats(self._formats, object_type, objects_df, folder)

    def finish(
        self, started_at: str, flavor: str, source: dict, bounds: Bounds
    ) -> dict:
        """Finalize each format, then write and return the manifest."""
        for fmt in self._formats:
            fmt.finish(self.folder)
        manifest = {
            "export_id": self._settings.export_id,
            "flavor": flavor,
            "export_start": started_at,
            "export_end": _utc_now_iso(),
            "source": source,
            "formats": self._format_names,
            "object_types": list(self._settings.chosen_types),
            "offsets": bounds.ranges,
            "node_prefix": get_node_prefix(),
            "privileged": bool(self._settings.person_types),
            "hostname": socket.gethostname(),
            "tool": {"name": "graphlake", "version": __version__},
        }
        write_manifest(self.folder.spark, self.folder.root, manifest)
        return read_manifest(self.folder.spark, self.folder.root)


def run_export(
    journal: Journal,
    settings: ExportSettings,
    *,
    masked: DataFrame | None = None,
    committed: DataFrame | None = None,
    blobs: DataFrame | None = None,
    rewrite: bool = False,
) -> dict:
    """Export a journal and return the manifest.

    ``masked`` lists the node ids that were taken down. If ``committed`` offsets are given, only
    messages that consumer has not read are exported. ``blobs`` supplies the file contents when
    ``with_data`` is set.

    Each type is decoded, written and marked complete independently, even if others fail. A rerun
    with the same export id resumes the unfinished types using the offset bounds of the first run.
    Rerunning a completed export is a no-op unless ``rewrite`` forces a full rewrite, for example
    to apply an extended mask list.
    """
    spark = journal.spark
    writer = ExportWriter(spark, settings, masked, blobs)
    folder = writer.folder
    manifest = read_manifest(spark, folder.root)
    if writer.is_satisfied_by(manifest) and not rewrite:
        return manifest

    started_at = writer.start()
    bounds, flavor = _load_or_save_bounds(journal, settings, committed, folder)

    def merge_persons() -> None:
        paths = (
            writer.sensitive.path(_NAMES_FOLDER, name) for name in settings.person_types
        )
        write_persons(
            spark.read.schema(PERSON_TABLE.schema).parquet(*paths).distinct(),
            writer.sensitive,
        )

    if manifest is not None:
        for step in (*settings.chosen_types, PERSON_TABLE.name):
            folder.revoke(step)
        invalidate_manifest(spark, folder.root)
    if pending_types := [
        name for name in settings.chosen_types if not folder.is_stamped(name)
    ]:
        _export_types(writer, journal, bounds.only(pending_types), masked)
    if settings.person_types:
        folder.once(PERSON_TABLE.name, merge_persons)

    _commit_offsets(folder, settings.export_id, bounds, committed)
    return writer.finish(started_at, flavor, journal.describe(), bounds)


def read_committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Read the end offsets of a completed export, to pass to the next one as ``committed``."""
    payload = files.read_json(spark, files.join(root, COMMITTED_OFFSETS_PATH))
    if payload is None:
        raise FileNotFoundError(
            f"The export under {root} has not committed its offsets"
        )
    rows = [(payload["export_id"], *offset) for offset in payload["offsets"]]
    return create_local_df(spark, rows, INPUT_TABLES["consumer_offsets"].schema)


def _load_or_save_bounds(
    journal: Journal,
    settings: ExportSettings,
    committed: DataFrame | None,
    folder: OutputFolder,
) -> tuple[Bounds, str]:
    """Return the export's offset bounds and flavor, as persisted by its first run."""
    object_types = settings.chosen_types
    path = folder.path(STATE_FOLDER, "bounds")

    def save_bounds() -> dict:
        extents = journal.extents(object_types)
        plan_bounds(extents, committed, settings.margin, object_types).save(
            folder.spark, path
        )
        return {"flavor": "full" if committed is None else "incremental"}

    flavor = folder.once("bounds", save_bounds)["flavor"]
    return Bounds.load(folder.spark, path, object_types), flavor


def _export_types(
    writer: ExportWriter, journal: Journal, bounds: Bounds, masked: DataFrame | None
) -> None:
    """Export the types in ``bounds`` concurrently, sharing the journal and mask list reads."""
    folder = writer.folder
    sensitive = writer.sensitive
    if masked is not None and len(bounds.ranges) > 1 and can_broadcast(masked):
        # Materialize a small mask list so that each type's broadcast does not re-read the source.
        masked = materialize(masked)
    mask = None if masked is None else MaskList(masked)

    def export_type(object_type: str) -> None:
        logger.info(
            "Replaying %d offsets of %s",
            bounds.only([object_type]).volume(),
            object_type,
        )
        _export_type(
            writer,
            validate_messages(get_messages(object_type), mask, [object_type]),
            object_type,
        )

    with split_by_topic(journal, bounds, sensitive and sensitive.root) as get_messages:
        run_concurrently(
            journal.spark,
            lambda name: folder.once(name, lambda: export_type(name)),
            bounds.ranges,
        )


def _export_type(
    writer: ExportWriter, validated_df: DataFrame, object_type: str
) -> None:
    """Stage one type's messages, then write its objects, rejects and person names concurrently."""
    sections = writer.sections_of(object_type)
    sensitive = writer.sensitive

    def write_section(section: str) -> None:
        if section == QUARANTINE_SECTION:
            quarantine = writer.quarantine_folder.for_part("topic", object_type)
            write_quarantine(staged.rejects(), quarantine)
        elif section == PERSON_SECTION:
            sensitive.save(
                staged.persons().write.format("parquet"), _NAMES_FOLDER, object_type
            )
        else:
            writer.write_objects(
                object_type, staged.objects(object_type), writer.folder
            )

    with stage(validated_df, sensitive and sensitive.root, sections) as staged:
        run_concurrently(validated_df.sparkSession, write_section, sections)


def _commit_offsets(
    folder: OutputFolder, export_id: str, bounds: Bounds, committed: DataFrame | None
) -> None:
    """Save the next offset to read per partition. Unread partitions keep their previous offset."""
    # Safe to collect: there is only one row per journal partition.
    previous_offsets = [] if committed is None else committed.collect()
    offsets = {
        (row.topic, row.partition_id): row.committed_offset for row in previous_offsets
    }
    offsets |= {
        (topic, partition): end_offset
        for topic, partition, _, end_offset in bounds.rows()
    }
    rows = [
        (*topic_partition, offset)
        for topic_partition, offset in sorted(offsets.items())
    ]
    payload = {"export_id": export_id, "offsets": rows}
    files.write_json(folder.spark, folder.path(COMMITTED_OFFSETS_PATH), payload)


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()
