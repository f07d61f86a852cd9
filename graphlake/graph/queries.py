"""Entry points for graph jobs on a directory of Parquet tables. Binary values are output as hex."""

from pyspark.sql import DataFrame, SparkSession

from graphlake.functions.binary import to_display_types
from graphlake.graph import (
    adjacency,
    aliases,
    heads,
    history,
    links,
    lookups,
    provenance,
    reach,
    statistics,
    trees,
)
from graphlake.graph.origin_history import OriginHistories
from graphlake.sinks.graph_files import write_id_list
from graphlake.sources.lists import read_named_list
from graphlake.sources.tables import Archive, read_table
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store_result


def graph_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, labelled edge list from the tables, without reading the journal."""
    return links.build_labelled_edges(Archive.from_parquet(spark, data_dir))


def graph_node_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nodes, numbered in byte order as required for graph compression."""
    return statistics.build_node_list(Archive.from_parquet(spark, data_dir))


def graph_adjacency_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write numbered forward and backward adjacency lists; return each arc with both positions."""
    folder = OutputFolder.for_job(spark, "adjacency", output)
    return adjacency.write_adjacency_lists(
        Archive.from_parquet(spark, data_dir), folder
    )


def graph_label_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edge labels, numbered in byte order, with their usage counts."""
    return statistics.build_label_list(Archive.from_parquet(spark, data_dir))


def graph_dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that are referenced but not stored, such as uncrawled submodules."""
    return statistics.find_dangling_nodes(Archive.from_parquet(spark, data_dir))


def graph_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions per node kind."""
    return statistics.compute_degree_distribution(Archive.from_parquet(spark, data_dir))


def graph_node_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank using ten iterations."""
    return statistics.compute_pagerank(Archive.from_parquet(spark, data_dir))


def branch_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias branch to its final target, or report it as dangling or cyclic."""
    return to_display_types(
        aliases.build_alias_report(read_table(spark, data_dir, "snapshot_branches"))
    )


def branches_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all branches except pull requests and other review branches."""
    return to_display_types(
        aliases.drop_review_branches(read_table(spark, data_dir, "snapshot_branches"))
    )


def lookup_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which ids in the ``lookup`` list exist in the dataset."""
    archive = Archive.from_parquet(spark, data_dir)
    return lookups.check_node_presence(
        archive, read_named_list(spark, data_dir, "lookup")
    )


def lookup_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct successors of the nodes in the ``lookup`` list."""
    archive = Archive.from_parquet(spark, data_dir)
    return to_display_types(
        lookups.get_successors(archive, read_named_list(spark, data_dir, "lookup"))
    )


def lookup_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct predecessors of the nodes in the ``lookup`` list."""
    archive = Archive.from_parquet(spark, data_dir)
    return to_display_types(
        lookups.get_predecessors(archive, read_named_list(spark, data_dir, "lookup"))
    )


def subdataset_open_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes that a subdataset built from the ``subset`` list would leave dangling."""
    archive = Archive.from_parquet(spark, data_dir)
    return lookups.find_external_references(
        archive, read_named_list(spark, data_dir, "subset")
    )


def lookup_origin_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits of the URLs in the ``origins`` list."""
    statuses = read_table(spark, data_dir, "visit_statuses")
    return lookups.get_origin_visits(
        statuses, read_named_list(spark, data_dir, "origins")
    )


def lookup_person_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions and releases of the people in the ``persons`` list."""
    archive = Archive.from_parquet(spark, data_dir)
    return lookups.get_person_contributions(
        archive, read_named_list(spark, data_dir, "persons")
    )


def reachable_from_origins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the nodes reachable from the ``origins`` list and write a subdataset id list."""
    archive = Archive.from_parquet(spark, data_dir)
    urls = read_named_list(spark, data_dir, "origins")
    reached = store_result(
        spark, lambda: reach.compute_distances_from_origins(archive, urls)
    ).frame
    write_id_list(
        reached.select("node_id"), OutputFolder.fresh(spark, "reachable", output)
    )
    return reached


def origins_holding_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every origin that has ever contained a node in the ``lookup`` list."""
    archive = Archive.from_parquet(spark, data_dir)
    return reach.find_containing_origins(
        archive, read_named_list(spark, data_dir, "lookup")
    )


def takedown_exclusive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes that a cascading takedown of the ``masked`` list would remove."""
    archive = Archive.from_parquet(spark, data_dir)
    return reach.compute_takedown_cascade(
        archive, read_named_list(spark, data_dir, "masked")
    )


def graph_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes that each year's visits added to the archive, per kind."""
    return reach.compute_growth_by_year(Archive.from_parquet(spark, data_dir))


def revisions_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions with ordered parents, classified as root, regular, merge or octopus."""
    return history.with_parents(Archive.from_parquet(spark, data_dir))


def revision_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revision generation numbers, which order commits without relying on their dates."""
    return history.compute_generation_numbers(Archive.from_parquet(spark, data_dir))


def release_final_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each release to its final target object and source tree."""
    return history.resolve_release_targets(Archive.from_parquet(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group origins into families of forks and mirrors."""
    return history.find_fork_families(Archive.from_parquet(spark, data_dir))


def fork_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits each fork is ahead of and behind its family's earliest archived origin."""
    return provenance.compute_fork_divergence(Archive.from_parquet(spark, data_dir))


def revision_first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first release containing each commit, which shows when a fix reached users."""
    return to_display_types(
        provenance.find_first_releases(Archive.from_parquet(spark, data_dir))
    )


def submodule_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project dependencies by matching current submodules to origins with their commits."""
    return to_display_types(
        provenance.find_submodule_providers(Archive.from_parquet(spark, data_dir))
    )


def origin_history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commit count, author count and date range of each origin's full history."""
    return OriginHistories(Archive.from_parquet(spark, data_dir)).sizes()


def origin_head_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's latest full snapshot, default branch and latest commit date."""
    return to_display_types(
        heads.get_head_revisions(Archive.from_parquet(spark, data_dir))
    )


def head_tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file path at the head of each origin."""
    return to_display_types(
        trees.list_head_files(Archive.from_parquet(spark, data_dir))
    )


def directory_total_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each directory's file count, size in bytes and depth when checked out."""
    return trees.compute_directory_sizes(Archive.from_parquet(spark, data_dir))


def content_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, find the earliest commit whose tree contains it."""
    return trees.find_first_appearances(Archive.from_parquet(spark, data_dir))


def revision_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each commit added, removed or modified."""
    return to_display_types(
        trees.compute_file_changes(Archive.from_parquet(spark, data_dir))
    )
