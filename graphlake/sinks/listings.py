"""Listings of exported snapshots with their branches and directories with their entries.

Listings can be rebuilt from the ORC tables unless several exported messages share an id, which
makes their rows indistinguishable. A small auxiliary format stores listings for only those objects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from graphlake.functions.branches import drop_null_branches
from graphlake.model import get_export_tables
from graphlake.operators.frames import union_all, materialize_if_large
from graphlake.operators.joins import lookup_join
from graphlake.operators.key_sets import KeySet
from graphlake.sinks.formats import ExportFormat, register_format
from graphlake.sinks.orc import orc_writer
from graphlake.sources.tables import read_orc
from graphlake.storage import files
from graphlake.storage.output import OutputFolder


@register_format
class SharedIdsFormat(ExportFormat):
    """Writes the listings of objects whose id appears in more than one exported message."""

    name = "shared_ids"
    object_types = ("snapshot", "directory")

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        duplicate_ids = KeySet(
            objects_df.groupBy("id").count().where("count > 1").select("id")
        )
        if object_type == "snapshot":
            item_columns = [inline_outer(drop_null_branches(col("branches")))]
        else:
            item_columns = ["raw_manifest", inline_outer("entries")]
        object_id = col("id")
        listing_df = duplicate_ids.keep(objects_df, object_id).select(
            object_id.alias(f"{object_type}_id"), *item_columns
        )
        folder.save(orc_writer(listing_df), self.name, object_type)


def read_listing(spark: SparkSession, root: str, object_type: str) -> DataFrame:
    """Return one row per branch or entry, or a null-padded row for an empty object.

    The export must include both the ``orc`` and ``shared_ids`` formats.
    """
    main_table, relation_table = get_export_tables(object_type)
    join_key = f"{object_type}_id"
    shared_ids_df = spark.read.orc(files.join(root, SharedIdsFormat.name, object_type))
    objects_df = read_orc(spark, root, main_table).withColumnRenamed("id", join_key)
    items_df = read_orc(spark, root, relation_table)
    empty_objects_df = objects_df.join(
        items_df.select(join_key).distinct(), join_key, "anti"
    )
    if "raw_manifest" in objects_df.columns:
        raw_manifests_df = objects_df.where("raw_manifest IS NOT NULL").dropDuplicates(
            [join_key]
        )
        items_df = lookup_join(
            items_df, materialize_if_large(raw_manifests_df), [join_key], "left"
        )
    unique_ids_df = KeySet(shared_ids_df.select(join_key)).remove(
        union_all([items_df, empty_objects_df]), col(join_key)
    )
    return union_all([shared_ids_df, unique_ids_df])
