"""Takedown list validation. A line masks nothing unless it exactly matches a node id."""

import logging
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    expr,
    lit,
    nullif,
    regexp_extract,
    translate,
    when,
)

from graphlake.functions.ids import KIND_AND_HASH, get_node_prefix
from graphlake.graph.links import owners
from graphlake.journal.screening import ILL_FORMED, validate_messages
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.operators.key_sets import KeySet
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import store

logger = logging.getLogger(__name__)


def audit_mask_list(
    masked: DataFrame, archive: Archive, messages: DataFrame, prefix: str | None = None
) -> DataFrame:
    """Return each distinct ``line`` with its intended ``node_id``, ``verdict`` and match counts.

    The verdict is ``exact``, ``miswritten`` (case or surrounding whitespace), ``foreign_prefix`` or
    ``unusable``. A node is ``exposed`` if it owns rows or messages but no line matches it exactly.
    ``prefix`` is the expected node id prefix and defaults to the session's.
    """
    prefix = get_node_prefix() if prefix is None else prefix
    trimmed = btrim("line", lit(" \t\r\n"))
    normalized = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    kind_and_hash = nullif(
        regexp_extract(normalized, rf":({KIND_AND_HASH})\z", 1), lit("")
    )
    node_id = concat(lit(prefix), kind_and_hash)
    verdict = (
        when(kind_and_hash.isNull(), "unusable")
        .when(node_id == col("line"), "exact")
        .when(node_id == normalized, "miswritten")
        .otherwise("foreign_prefix")
    )
    columns = {
        "node_id": node_id,
        "verdict": verdict,
        "owner": concat(lit(get_node_prefix()), kind_and_hash),
    }
    classified = masked.distinct().withColumns(columns)
    lines = store(classified, exact=expr("count_if(verdict = 'exact')"))
    if inexact_count := lines.rows - lines.metrics["exact"]:
        logger.warning(
            "%d mask lines are not exact node ids with the prefix %s",
            inexact_count,
            prefix,
        )

    well_formed = validate_messages(messages).where(
        ~col("fault").eqNullSafe(ILL_FORMED)
    )
    owner_dfs = [
        owners(archive).selectExpr("node_id AS owner", "true AS is_row"),
        well_formed.selectExpr("owner", "true AS is_message"),
    ]
    matches = KeySet(lines.frame.select("owner")).keep(
        union_all(owner_dfs), col("owner")
    )
    owner_stats = union_all([matches, lines.frame.select("owner", "verdict")]).groupBy(
        "owner"
    )
    owner_stats = owner_stats.agg(
        count("is_row").alias("row_count"),
        count("is_message").alias("message_count"),
        expr("any(verdict IS NULL) AND NOT any(verdict <=> 'exact') AS exposed"),
    )
    audited = lookup_join(lines.frame, owner_stats, ["owner"], "left")
    return audited.drop("owner").fillna(0).fillna(False)
