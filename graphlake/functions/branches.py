"""Snapshot branch predicates, and alias resolution within a single message's branch array."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    unhex,
    when,
)

from graphlake.functions import bind

ALIAS = "alias"

# A name that starts with REF_PREFIX is a review branch, unless it has a standard prefix.
REF_PREFIX = b"refs/"
STANDARD_REF_PREFIXES = (b"refs/heads", b"refs/tags")


def is_review_branch_name(name: Column) -> Column:
    """Check whether a name denotes a review branch, such as a pull request; false for null."""
    is_review = startswith(name, lit(REF_PREFIX))
    for prefix in STANDARD_REF_PREFIXES:
        is_review &= ~startswith(name, lit(prefix))
    return coalesce(is_review, lit(False))


def is_null_branch(branch: Column) -> Column:
    """Check whether a branch has a null target or target type."""
    return branch["target"].isNull() | branch["target_type"].isNull()


def drop_null_branches(branches: Column) -> Column:
    """Remove branches with a null target or target type from an array."""
    return F.filter(branches, lambda branch: ~is_null_branch(branch))


def resolve_branch_aliases(branches: Column) -> Column:
    """Resolve each branch in an array to the final branch of its alias chain.

    An element is null if its chain has a cycle or reaches a missing or null branch. If a name is
    duplicated, aliases resolve to its first occurrence.
    """
    num_steps = ceil(log2(size(branches) + 1)).cast("int")

    def build_pointers(name_index: Column) -> Column:
        def find_index(name: Column) -> Column:
            """Find a branch by binary search, to avoid scanning the whole array for each alias."""

            def search_step(start: Column, exponent: Column) -> Column:
                probe = start + F.pow(2, exponent).cast("int")
                return when(get(name_index, probe - 1)["name"] < name, probe).otherwise(
                    start
                )

            def get_index_if_match(start: Column) -> Column:
                entry = get(name_index, start)
                return when(entry["name"] == name, entry["index"])

            return aggregate(
                sequence(num_steps, lit(0)), lit(0), search_step, get_index_if_match
            )

        def get_next_index(branch: Column, index: Column) -> Column:
            target_index = bind(unhex(branch["target"]), find_index)
            next_index = when(branch["target_type"] == ALIAS, target_index).otherwise(
                index
            )
            return when(~is_null_branch(branch), next_index)

        return transform(branches, get_next_index)

    def to_index_entry(branch: Column, index: Column) -> Column:
        return struct(branch["name"].alias("name"), index.alias("index"))

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return transform(pointers, lambda index: get(pointers, index))

    def get_resolved_branch(index: Column) -> Column:
        branch = get(branches, index)
        return when(branch["target_type"] != ALIAS, branch)

    pointers = bind(sort_array(transform(branches, to_index_entry)), build_pointers)
    return transform(
        aggregate(array_repeat(lit(0), num_steps), pointers, jump_pointers),
        get_resolved_branch,
    )


def without_reviews(branches: Column) -> Column:
    """Remove branches that resolve to a review branch from an array."""
    return bind(
        resolve_branch_aliases(branches),
        lambda resolved: F.filter(
            branches, lambda _, i: ~is_review_branch_name(get(resolved, i)["name"])
        ),
    )
