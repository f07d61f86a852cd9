"""Test lookups, studies and audits against hand-computed results on a small synthetic archive."""

import hashlib
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from graphlake.graph import queries as graph
from graphlake.journal import queries as journal
from graphlake.studies import queries as studies
from tests import builders as b
from tests.builders import digest, node, make_revision_row, write_tables
from tests.comparing import rows

TOOL = "https://hub.example/tool"
FORK = "ssh://git@HUB.example:22/fork"
GONE = "gone"
VISIT_DATE = datetime(2023, 3, 1, tzinfo=UTC)
# A Monday, a Friday (already Saturday in UTC+1), and a Wednesday.
FIRST_DATE = datetime(2020, 6, 1, tzinfo=UTC)
SECOND_DATE = datetime(2021, 12, 31, 23, 30, tzinfo=UTC)
THIRD_DATE = datetime(2022, 6, 1, tzinfo=UTC)
ANA, BO = (hashlib.sha256(name).digest() for name in (b"Ana", b"Bo"))
PLAIN, EXECUTABLE = 0o100644, 0o100755


def offset_visit_date(seconds: int) -> datetime:
    return VISIT_DATE + timedelta(seconds=seconds)


def make_commit_row(
    name: str, tree: str, author: bytes, date: datetime, message: bytes, **overrides
) -> tuple:
    authorship = {
        "author": author,
        "committer": ANA,
        "date": date,
        "committer_date": date,
    }
    return make_revision_row(
        digest(name), directory=digest(tree), message=message, **authorship, **overrides
    )


@pytest.fixture(scope="module")
def project(tmp_path_factory) -> str:
    """Write a repo with commits c1 and c2, a fork that merges both in c3, and a missing origin."""
    trees = {
        "t1": [(b"run", "script", PLAIN), (b"README", "draft", PLAIN)],
        "t2": [(b"run", "script", EXECUTABLE), (b"README", "manual", PLAIN)],
        "t3": [(b"start", "script", EXECUTABLE), (b"README", "manual", PLAIN)],
    }
    tables = {
        "visit_statuses": [
            (TOOL, 1, VISIT_DATE, "created", None, "git"),
            *[(TOOL, 1, offset_visit_date(30), "full", digest("s1"), None)] * 2,
            (TOOL, 2, offset_visit_date(99), "failed", None, "git"),
            (FORK, 1, VISIT_DATE, "full", digest("s2"), "git"),
            (GONE, 1, VISIT_DATE, "not_found", None, "git"),
        ],
        "snapshot_branches": [
            (digest("s1"), b"HEAD", b"refs/heads/main".hex(), "alias"),
            (digest("s1"), b"refs/heads/main", digest("c2"), "revision"),
            (digest("s2"), b"refs/pull/1", digest("c3"), "revision"),
            (digest("s2"), b"proposed", b"refs/pull/1".hex(), "alias"),
            (digest("s2"), b"HEAD", b"nowhere".hex(), "alias"),
        ],
        "revisions": [
            *[make_commit_row("c1", "t1", ANA, FIRST_DATE, b"[1] Add a script")] * 2,
            make_commit_row(
                "c2", "t2", BO, SECOND_DATE, b"\xffFIX: the mode", date_offset=60
            ),
            make_commit_row("c3", "t3", ANA, THIRD_DATE, b"fix the name"),
        ],
        "revision_history": [
            (digest(child), digest(parent), rank)
            for child, parent, rank in (
                ("c2", "c1", 0),
                ("c3", "c2", 0),
                ("c3", "c1", 1),
            )
        ],
        "directory_entries": [
            (digest(tree), name, "file", digest(target), perms)
            for tree, entries in trees.items()
            for name, target, perms in entries
        ],
        "file_contents": [("", digest("script"), "", "", 12, "visible")],
        "list_lines": [
            *(
                ("lookup", line)
                for line in (node("snp", "s1"), node("cnt", "draft"), "# note")
            ),
            *(("origins", url) for url in (TOOL, TOOL, "unknown")),
            *(("persons", name) for name in ("Bo", "ana")),
            ("masked", node("ori", FORK)),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("studied"), tables)


def test_referenced_but_unstored_node_is_absent(spark, project):
    assert dict(rows(graph.lookup_presence(spark, project))) == {
        node("snp", "s1"): "present",
        node("cnt", "draft"): "absent",
        "# note": "invalid",
    }


def test_alias_resolves_to_final_target(spark, project):
    assert rows(graph.lookup_successors(spark, project)) == [
        (node("snp", "s1"), node("rev", "c2"), name.hex())
        for name in (b"HEAD", b"refs/heads/main")
    ]


def test_edges_skip_dangling_aliases_and_preserve_duplicates(spark, project):
    edges = rows(graph.graph_edges_from_tables(spark, project))
    assert [edge[1:] for edge in edges if edge[0] == node("snp", "s2")] == [
        (node("rev", "c3"), b.b64(name), None) for name in (b"proposed", b"refs/pull/1")
    ]
    assert edges.count((node("ori", TOOL), node("snp", "s1"), None, None)) == 2
    counts_by_src_kind = Counter(src.split(":")[2] for src, *_ in edges)
    assert counts_by_src_kind == {"ori": 3, "snp": 4, "rev": 4 + 3, "dir": 6}


def test_filters_out_review_branches_and_their_aliases(spark, project):
    remaining_df = graph.branches_without_reviews(spark, project).select(
        "snapshot_id", "name"
    )
    assert set(rows(remaining_df)) == {
        (digest(snapshot), name.hex())
        for snapshot, name in (
            ("s1", b"HEAD"),
            ("s1", b"refs/heads/main"),
            ("s2", b"HEAD"),
        )
    }


def test_visit_lookup_uses_latest_non_null_values(spark, project):
    assert rows(graph.lookup_origin_visits(spark, project)) == [
        (TOOL, 1, VISIT_DATE, offset_visit_date(30), 2, "full", digest("s1"), "git"),
        (
            TOOL,
            2,
            offset_visit_date(99),
            offset_visit_date(99),
            1,
            "failed",
            None,
            "git",
        ),
    ]


def test_person_lookup_requires_exact_name_match(spark, project):
    actual = rows(graph.lookup_person_work(spark, project))
    assert actual == [("Bo", "revision_author", digest("c2"), SECOND_DATE)]


def test_deleted_file_is_reachable_through_history(spark, project):
    assert rows(graph.origins_holding_objects(spark, project)) == [
        (node("cnt", "draft"), TOOL),
        (node("cnt", "draft"), FORK),
        (node("snp", "s1"), TOOL),
    ]


def test_fork_takedown_excludes_shared_objects(spark, project):
    exclusive_nodes = [node("snp", "s2"), node("rev", "c3"), node("dir", "t3")]
    removed = dict(rows(graph.takedown_exclusive_objects(spark, project)))
    assert removed == {node("ori", FORK): True, **dict.fromkeys(exclusive_nodes, False)}


def test_fork_families_group_origins_with_shared_history(spark, project):
    families = rows(graph.fork_families(spark, project))
    assert families == [(GONE, GONE, 1), (TOOL, TOOL, 2), (FORK, TOOL, 2)]


def test_head_revision_ignores_later_failed_visit(spark, project):
    assert rows(graph.origin_head_revisions(spark, project)) == [
        (
            TOOL,
            offset_visit_date(30),
            digest("s1"),
            b"refs/heads/main".hex(),
            digest("c2"),
            "revision",
            SECOND_DATE,
        ),
        (FORK, VISIT_DATE, digest("s2"), None, None, None, None),
    ]


def test_content_first_appearance_uses_earliest_commit(spark, project):
    assert set(rows(graph.content_first_appearance(spark, project))) == {
        (digest("script"), digest("c1"), FIRST_DATE),
        (digest("draft"), digest("c1"), FIRST_DATE),
        (digest("manual"), digest("c2"), SECOND_DATE),
    }


def test_rename_is_reported_as_removal_and_addition(spark, project):
    changes = rows(graph.revision_file_changes(spark, project))
    assert [
        (commit, bytes.fromhex(path), kind) for commit, path, kind, *_ in changes
    ] == sorted(
        [
            (digest("c1"), b"README", "added"),
            (digest("c1"), b"run", "added"),
            (digest("c2"), b"README", "modified"),
            (digest("c2"), b"run", "mode"),
            (digest("c3"), b"run", "removed"),
            (digest("c3"), b"start", "added"),
        ]
    )


def test_file_names_are_ranked_by_distinct_target_count(spark, project):
    ranked = rows(studies.top_file_names(spark, project).drop("name_hex"))
    assert ranked == [(1, "README", 2), (2, "run", 1), (3, "start", 1)]


def test_most_copied_contents_report_most_frequent_name(spark, project):
    assert rows(studies.most_copied_contents(spark, project)) == [
        (1, digest("script"), 3, 2, b"run".hex(), 12),
        (2, digest("manual"), 2, 1, b"README".hex(), None),
        (3, digest("draft"), 1, 1, b"README".hex(), None),
    ]


def test_host_normalization_ignores_user_port_and_case(spark, project):
    assert rows(studies.visit_outcomes_by_host(spark, project)) == [
        ("", 2023, 1, 1, 0, 1, 0, None),
        ("hub.example", 2023, 3, 2, 2, 1, 0, 15.0),
    ]


def test_commit_activity_uses_author_local_time(spark, project):
    activity = rows(studies.commit_activity_by_year(spark, project))
    assert activity == [(2020, 1, 1, 0, 0.0, 0.0), (2022, 2, 2, 1, 1.5, 0.5)]


def test_author_cohorts_use_utc(spark, project):
    cohorts = rows(studies.author_cohort_retention(spark, project))
    assert cohorts == [
        (2020, 2020, 1, 1, 1.0),
        (2020, 2022, 1, 1, 1.0),
        (2021, 2021, 1, 1, 1.0),
    ]


def test_first_word_extraction_skips_leading_non_letter_bytes(spark, project):
    words = rows(studies.commit_message_top_words(spark, project))
    assert words == [(1, "fix", 2, 2), (2, "add", 1, 1)]


def test_blob_audit_checks_length_before_checksum(spark, data_dir):
    def make_content_row(data: bytes) -> tuple:
        hashes = (hashlib.sha1(data), hashlib.sha1(b"blob %d\0%b" % (len(data), data)))
        return (
            *(h.hexdigest() for h in (*hashes, hashlib.sha256(data))),
            "",
            len(data),
            "visible",
        )

    # Two of these blobs are intentionally corrupted.
    stored_blobs = {b"": b"", b"cut short": b"cut", b"flipped": b"flopped"}
    input_dir = data_dir(
        file_contents=map(make_content_row, [*stored_blobs, b"lost"]),
        blob_store=[
            (make_content_row(data)[0], blob) for data, blob in stored_blobs.items()
        ],
    )
    assert set(rows(studies.blob_checksum_audit(spark, input_dir))) == {
        (make_content_row(b"")[1], 0, "ok"),
        (make_content_row(b"cut short")[1], 3, "wrong_length"),
        (make_content_row(b"flipped")[1], 7, "wrong_checksum"),
        (make_content_row(b"lost")[1], None, "missing"),
    }


@pytest.fixture(scope="module")
def announcements(tmp_path_factory) -> str:
    """Write a journal and a committed offset for an export that has consumed two messages.

    The first message is intentionally truncated.
    """
    tables = {
        "journal_messages": [
            b.make_message("origin", 100, '{"url": "a', key="a"),
            b.make_message("origin", 198, {"url": "a"}, key="a"),
            b.make_message("origin", 200, {"url": "a"}, key="a"),
            b.make_message("origin", 209, {"url": "hidden"}),
            b.make_message(
                "origin_visit_status", 20, b.make_visit_status("a", type=None)
            ),
            b.make_message("gossip", 1, {}),
        ],
        "consumer_offsets": [("weekly", "origin", 0, 200)],
        "list_lines": [("masked", node("ori", "hidden"))],
    }
    return write_tables(tmp_path_factory.mktemp("announced"), tables)


def test_deduplication_ignores_malformed_messages(spark, announcements):
    assert [
        row[2:] for row in rows(journal.journal_message_outcomes(spark, announcements))
    ] == [
        (1, "unknown_topic", None),
        (100, "ill_formed", None),
        (198, "kept", 198),
        (200, "duplicate", 198),
        (209, "masked", None),
        (20, "kept", 20),
    ]


def test_offset_margin_rereads_consumed_messages(spark, announcements):
    assert [
        row[1:] for row in rows(journal.journal_plan_bounds(spark, announcements))
    ] == [
        (95, "origin", 0, 190, 210, 3),
        (95, "origin_visit_status", 0, 19, 21, 1),
        (100, "origin", 0, 200, 210, 2),
        (100, "origin_visit_status", 0, 20, 21, 1),
    ]


def test_topic_without_committed_offset_is_fully_unconsumed(spark, announcements):
    assert [
        row[1:] for row in rows(journal.journal_replay_progress(spark, announcements))
    ] == [
        ("origin", 2, 2, 1, 10, b.JOURNAL_START + timedelta(hours=200)),
        ("origin_visit_status", 0, 1, 1, 1, b.JOURNAL_START + timedelta(hours=20)),
    ]


def test_status_with_null_type_is_reported_as_repaired(spark, announcements):
    repairs = rows(journal.journal_repair_report(spark, announcements))
    assert repairs == [("origin_visit_status", 0, 20, "no_type", 1)]
