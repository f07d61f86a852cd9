"""The export manifest, written last to mark an export as complete and describe its contents."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from graphlake.storage import files

MANIFEST_PATH = "meta/export.json"


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """Return the manifest under ``root``, or ``None`` if there is no complete export."""
    return files.read_json(spark, files.join(root, MANIFEST_PATH))


def write_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Write the manifest, marking the export under ``root`` as complete."""
    files.write_json(spark, files.join(root, MANIFEST_PATH), manifest)


def invalidate_manifest(spark: SparkSession, root: str) -> None:
    """Mark the export under ``root`` as incomplete before its files are rewritten."""
    files.write_json(spark, files.join(root, MANIFEST_PATH), None)


def manifest_covers(
    manifest: dict | None, object_types: Iterable[str], formats: Iterable[str] = ()
) -> bool:
    """Return whether the manifest exists and lists all the given object types and formats."""
    return (
        manifest is not None
        and set(object_types) <= set(manifest["object_types"])
        and set(formats) <= set(manifest["formats"])
    )
