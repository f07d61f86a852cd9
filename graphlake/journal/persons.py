"""The mapping from pseudonyms to full names. Any dataset that contains it is sensitive (PII)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from graphlake.functions.binary import cut_fullname, pseudonymize_fullname
from graphlake.journal.schema import PERSON_FIELDS
from graphlake.journal.screening import filter_valid_messages, validate_messages
from graphlake.operators.joins import lookup_join, sample_for_skew

PERSON_TYPES = tuple(PERSON_FIELDS)


def extract_person_mentions(validated: DataFrame) -> DataFrame:
    """Return a person table row, with ``logged_at``, for each full name in a valid message."""
    names = filter_valid_messages(validated).select(
        "logged_at", explode("fullnames").alias("fullname")
    )
    return names.select(
        pseudonymize_fullname("fullname").alias("sha256_fullname"),
        cut_fullname("fullname").alias("fullname"),
        "logged_at",
    )


def build_person_table(messages: DataFrame, masked: DataFrame | None) -> DataFrame:
    """Build the person table from journal messages without writing it to storage."""
    return (
        extract_person_mentions(validate_messages(messages, masked, PERSON_TYPES))
        .drop("logged_at")
        .distinct()
    )


def reidentify_revisions(revisions: DataFrame, persons: DataFrame) -> DataFrame:
    """Look up each revision's ``author_name`` and ``committer_name``, null for unknown persons."""
    roles = PERSON_FIELDS["revision"]
    revisions = revisions.select("id", *roles)
    skew_sample = sample_for_skew(revisions)
    enriched = revisions.distinct()
    for role in roles:
        names = persons.selectExpr(
            f"sha256_fullname AS {role}", f"fullname AS {role}_name"
        )
        enriched = lookup_join(enriched, names, [role], "left", skew_sample)
    return enriched.drop(*roles)
