"""Community detection for origins that share far more contributors than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from graphlake.graph.origin_history import OriginHistories
from graphlake.operators.communities import detect_bipartite_communities
from graphlake.operators.joins import shuffle_lookup_join
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


def detect_origin_communities(archive: Archive) -> DataFrame:
    """Return each origin's ``community`` (its minimum member URL) and ``contributor_count``.

    An origin's contributors are all authors in its full history. An author's edges are
    down-weighted by the number of projects they commit to, so bots do not merge unrelated
    communities. A project is always grouped with its forks and mirrors, and one with no shared
    contributors forms its own community.
    """
    histories = OriginHistories(archive)
    edges = materialize(histories.lineage_ties().toDF("member", "tie"))
    shared_neighbors = edges.groupBy("tie").count().where("count > 1").select("tie")
    assignments = detect_bipartite_communities(
        shuffle_lookup_join(edges, shared_neighbors, ["tie"], "semi")
    )
    origins = materialize(histories.summaries())
    members = materialize(
        shuffle_lookup_join(
            origins, assignments.toDF("lineage", "found"), ["lineage"], "left"
        ).selectExpr(
            "origin",
            "coalesce(found, lineage, sha2(origin, 256)) AS found",
            "author_count AS contributor_count",
        )
    )
    communities = members.groupBy("found").agg(
        F.min("origin").alias("community"), count("*").alias("community_size")
    )
    return shuffle_lookup_join(members, communities, ["found"]).select(
        "origin", "community", "community_size", "contributor_count"
    )
