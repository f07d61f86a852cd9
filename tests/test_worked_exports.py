"""Test small journal exports against hand-computed results. All names and URLs are fictional."""

import hashlib
from datetime import UTC, datetime

import pytest

from graphlake.graph import queries as graph
from graphlake.plans import export_queries as exports
from tests import builders as b
from tests.builders import digest, node, make_revision_row, write_tables
from tests.comparing import rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
VISIT_DATE = datetime(2025, 2, 1, 10, tzinfo=UTC)


@pytest.fixture(scope="module")
def announced(tmp_path_factory) -> str:
    """Write journal messages for the origins "lib" and "Lib" and the masked origin "hidden"."""
    visit = {
        "origin": "lib",
        "visit": 1,
        "date": "2025-02-01T15:30:00+05:30",
        "type": "git",
    }
    header = {"key": b.b64(b"note"), "value": ""}
    # The overflowing date and the invalid UTF-8 message are both intentional.
    release = b.make_release(
        "v1",
        target=digest("merge"),
        message=b.b64(b"\xff"),
        author=b.person(b"Ana"),
        date=b.make_git_date(2**62, raw=None, offset=-90),
    )
    merge_commit = b.make_revision(
        "merge", "left", "right", "left", extra_headers=[header, header]
    )
    tables = {
        "journal_messages": [
            b.make_message("origin", 10, {"url": "lib"}, key="lib"),
            b.make_message("origin", 20, {"url": "Lib"}),
            b.make_message("origin", 95, {"url": "lib"}, key="lib"),
            b.make_message("origin", 101, {"url": "hidden"}),
            b.make_message("origin_visit", 1, visit, key="visit"),
            b.make_message("origin_visit", 2, {**visit, "visit": 2}, key="visit"),
            b.make_message(
                "origin_visit_status",
                1,
                b.make_visit_status("lib", snapshot=digest("s"), type=None),
            ),
            b.make_message("origin_visit_status", 2, b.make_visit_status("hidden")),
            b.make_message("release", 1, release),
            b.make_message("revision", 1, merge_commit),
            b.make_message("content", 1, b.make_content("empty", length=0)),
            b.make_message("content", 2, b.make_content("lost")),
            b.make_message("skipped_content", 1, {"status": "absent", "length": -1}),
        ],
        "blob_store": [(digest(("sha1", "empty")), b"")],
        "consumer_offsets": [("weekly", "origin", 0, 100)],
        "list_lines": [("masked", node("ori", "hidden")), ("masked", node("snp", "s"))],
    }
    return write_tables(tmp_path_factory.mktemp("exported"), tables)


@pytest.fixture(scope="module")
def stored(tmp_path_factory) -> str:
    """Write a release that targets a duplicated commit whose directory is missing."""
    release_row = (
        digest("v1"),
        b' "v1", \xff\n',
        b"",
        digest("c"),
        "revision",
        *[None] * 5,
    )
    tables = {
        "releases": [release_row],
        "revisions": [make_revision_row(digest("c"))] * 2,
    }
    return write_tables(tmp_path_factory.mktemp("stored"), tables)


def test_origin_urls_are_case_sensitive(spark, announced):
    actual = rows(exports.export_origins(spark, announced))
    assert actual == sorted((digest(url), url) for url in ("lib", "Lib"))


def test_visit_deduplication_keeps_first_message_per_key(spark, announced):
    assert rows(exports.export_origin_visits(spark, announced)) == [
        ("lib", 1, VISIT_DATE, "git")
    ]


def test_visit_status_is_masked_by_origin_not_snapshot(spark, announced):
    actual = rows(exports.export_visit_statuses(spark, announced))
    assert actual == [("lib", 1, VISIT_DATE, "full", digest("s"), None)]


def test_overflowing_date_preserves_utc_offset(spark, announced):
    ((*passthrough_values, author, date, offset_minutes, raw_offset, _),) = rows(
        exports.export_releases(spark, announced)
    )
    assert passthrough_values == [
        digest("v1"),
        b"v1".hex(),
        "ff",
        digest("merge"),
        "revision",
    ]
    assert author == hashlib.sha256(b"Ana").hexdigest()
    assert (date, offset_minutes, raw_offset) == (EPOCH, -90, b"-0130".hex())


def test_duplicate_parents_and_headers_are_preserved(spark, announced):
    assert set(rows(exports.export_revision_history(spark, announced))) == {
        (digest("merge"), digest(parent), rank)
        for rank, parent in enumerate(["left", "right", "left"])
    }
    headers = rows(exports.export_revision_headers(spark, announced))
    assert headers == [(digest("merge"), b"note".hex(), "")] * 2


def test_distinguishes_empty_blob_from_missing_blob(spark, announced):
    contents_df = exports.export_contents_with_data(spark, announced).select(
        "sha1_git", "data"
    )
    assert dict(rows(contents_df)) == {digest("empty"): "", digest("lost"): None}


def test_skipped_content_allows_null_checksums(spark, announced):
    actual = rows(exports.export_skipped_contents(spark, announced))
    assert actual == [(None, None, None, None, -1, "absent", None)]


def test_deduplication_ignores_messages_before_start_offset(spark, announced):
    result_df = exports.export_from_committed_offsets(spark, announced).where(
        "topic = 'origin'"
    )
    assert rows(result_df) == [("origin", 0, 95, "lib", node("ori", "lib"))]


def test_coverage_includes_empty_types_but_not_excluded_types(spark, announced):
    actual = rows(exports.export_selected_types(spark, announced))
    assert {name: count for name, covered, count in actual if covered} == {
        "origin": 3,
        "origin_visit_status": 2,
        "snapshot": 0,
        "release": 1,
        "revision": 1,
    }
    assert [count for _, covered, count in actual if not covered] == [None] * 4


def test_failure_in_one_format_does_not_affect_other_formats(spark, announced):
    result_df = exports.export_custom_format(spark, announced).where("topic LIKE 're%'")
    assert rows(result_df) == [
        ("notes", "release", 0, 1),
        ("notes", "revision", 1, 0),
        ("orc", "release", 1, 0),
        ("orc", "revision", 1, 0),
    ]


def test_edge_to_masked_node_is_preserved(spark, announced):
    expected_edges = [
        (node("ori", "lib"), node("snp", "s")),
        (node("rel", "v1"), node("rev", "merge")),
        (node("rev", "merge"), node("dir", "root")),
        *(
            (node("rev", "merge"), node("rev", parent))
            for parent in ("left", "right", "left")
        ),
    ]
    result_df = exports.export_graph_files(spark, announced).where(
        "file_kind = 'edges'"
    )
    assert rows(result_df.select("line")) == sorted(
        (" ".join(edge),) for edge in expected_edges
    )


def test_pagerank_accumulates_at_end_of_chain(spark, stored):
    # At convergence, each node has the same base score plus 0.85 of its predecessor's score.
    raw_scores = {
        node("rel", "v1"): 1,
        node("rev", "c"): 1.85,
        node("dir", "root"): 2.5725,
    }
    expected = {
        node_id: score / sum(raw_scores.values())
        for node_id, score in raw_scores.items()
    }
    assert dict(rows(graph.graph_node_rank(spark, stored))) == pytest.approx(
        expected, abs=1e-3
    )
