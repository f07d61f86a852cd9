"""Tests for journal message validation and decoding. The corrupt messages are synthetic."""

import hashlib
import json
import time
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, inline, size

from graphlake.functions.branches import without_reviews
from graphlake.journal.repair import repair_messages
from graphlake.journal.rows import build_object_edges
from graphlake.journal.screening import filter_valid_messages, validate_messages
from graphlake.journal.staging import stage
from graphlake.sources.journal import MESSAGE_SCHEMA
from tests import builders as b
from tests.builders import digest, node
from tests.comparing import rows

URL = "https://hub.example/made/up"
ORIGIN = json.dumps({"url": URL})

VALID_MESSAGES = [
    ("origin", f" \n{ORIGIN}\t"),
    (
        "origin",
        {"url": URL, "unlisted": {"url": 1}, "unreadable": "x", "closed": False},
    ),
    ("origin", '{"\\u0075rl": "escaped key"}'),
    *(
        ("origin", {"url": text})
        for text in ("", "12", "true", "[1]", '{"a":1}', '"q"', "a\nb")
    ),
    ("snapshot", {"id": "1234", "branches": [{"name": "true"}]}),
    (
        "release",
        b.make_release(
            1, id="", date=b.make_git_date(-(2**63), 999_999, None, offset=-(2**31))
        ),
    ),
    ("revision", b.make_revision(1, extra_headers=None)),
    ("skipped_content", {"status": "absent"}),
]
MALFORMED_MESSAGES = [
    *(
        ("origin", text)
        for text in (None, "", "null", "12", "[]", "{}", ORIGIN[:-1], f"[{ORIGIN}]")
    ),
    *(
        ("origin", ORIGIN + suffix)
        for suffix in ("x", "}", "]}", ORIGIN, f",{ORIGIN}", ",")
    ),
    *(
        ("origin", ORIGIN + suffix)
        for suffix in (
            '],"z":[1',
            '],"closed":true} junk',
            f'],"body":[{ORIGIN}',
            ",{}]}",
        )
    ),
    ("origin", ORIGIN.replace('"', "'")),
    *(
        ("origin", {"url": invalid})
        for invalid in (None, 12, -1.5, True, [], {}, [URL])
    ),
    ("origin", {"URL": URL}),
    *(
        ("origin_visit", b.make_visit_status(URL, visit))
        for visit in ("1", 1.0, 2**63, True, "")
    ),
    *(
        ("origin_visit", b.make_visit_status(URL, date=date))
        for date in (
            "2025-01-01",
            "2025-01-01T00:00:00",
            "2025-02-30T00:00:00Z",
            "now",
            5,
        )
    ),
    *(
        ("snapshot", {"id": invalid, "branches": []})
        for invalid in ("abc", "AB", "ab\n\n", 1234)
    ),
    *(
        ("snapshot", {"id": "ab", "branches": invalid})
        for invalid in (None, {}, "", [None], [[]], [{}])
    ),
    *(
        ("release", b.make_release(1) | {"name": invalid})
        for invalid in ("YQ", "Y===", "YQ==YQ==", "a-_b", True)
    ),
    *(
        ("release", b.make_release(1, author=invalid))
        for invalid in ({}, "", [], [b.person(b"x")])
    ),
    *(
        ("release", b.make_release(1, date=b.make_git_date(0, micros)))
        for micros in (-1, 10**6, None)
    ),
    ("release", b.make_release(1, date=b.make_git_date(0, offset=2**31))),
    ("release", b.make_release(1, date=b.make_git_date(0, negative_utc=0))),
    ("revision", b.make_revision(1) | {"parents": [None]}),
    ("revision", b.make_revision(1, extra_headers=[{"key": "YQ=="}])),
    ("directory", b.make_directory(1, comment=None)),
    ("directory", b.make_directory(1, b.make_entry(b"a/b", 1, perms=2**31))),
]


@pytest.fixture
def journal(frame):
    def build(messages):
        records = [
            b.make_message(topic, offset, value)
            for offset, (topic, value) in enumerate(messages)
        ]
        return frame(records, MESSAGE_SCHEMA)

    return build


@pytest.fixture
def objects(journal):
    def build(topic, *values):
        validated_df = validate_messages(
            journal([(topic, value) for value in values]), object_types=[topic]
        )
        return repair_messages(filter_valid_messages(validated_df), topic)

    return build


def test_only_well_formed_messages_are_accepted(journal):
    cases = VALID_MESSAGES + MALFORMED_MESSAGES
    errors = rows(validate_messages(journal(cases)).select("log_offset", "fault"))
    assert [
        cases[offset] for offset, error in errors if error is None
    ] == VALID_MESSAGES
    assert [error for _, error in errors if error] == ["ill_formed"] * len(
        MALFORMED_MESSAGES
    )


def test_rejected_messages_include_error_details(journal):
    directory_with_slash = b.make_directory(1, b.make_entry(b"a/b", 1))
    values = [
        None,
        "{",
        b.make_directory(1) | {"id": "n/a"},
        b.make_directory(1, note=1),
        directory_with_slash,
    ]
    validated_df = validate_messages(
        journal([("directory", value) for value in values]), None, ["directory"]
    )
    assert rows(validated_df.select("log_offset", "fault", "detail")) == [
        (0, "ill_formed", "no value"),
        (1, "ill_formed", "not a JSON object with the expected types"),
        (2, "ill_formed", "missing or malformed field: id"),
        (3, "ill_formed", "unlisted field"),
        (4, "invalid_directory", "an entry name holds a slash"),
    ]


def test_iso_8601_variants_parse_to_same_timestamp(objects):
    timestamps = [
        "2025-03-01T00:30:00Z",
        "2025-03-01T06:00:00.000+05:30",
        "2025-02-28T23:30-01",
    ]
    timestamps += ["20250301T013000+0100", "2025-03-01T00:30:00,0000009-00:00"]
    visits_df = objects(
        "origin_visit", *(b.make_visit_status(URL, date=text) for text in timestamps)
    )
    assert (
        rows(visits_df.select("date"))
        == [(datetime(2025, 3, 1, 0, 30, tzinfo=UTC),)] * 5
    )


def test_offset_bytes_take_precedence_over_numeric_offset(objects):
    git_dates = [
        b.make_git_date(5, 7, b"+0100", offset=120),
        b.make_git_date(5, 7, None, offset=-210),
        b.make_git_date(5, 7, None, offset=0, negative_utc=True),
        b.make_git_date(5, 7, None),
        b.make_git_date(10**12, 7, b"+0200"),
        None,
    ]
    releases_df = objects(
        "release", *(b.make_release(1, date=git_date) for git_date in git_dates)
    )
    columns = (
        "log_offset",
        "unix_micros(date)",
        "date_offset",
        "date_raw_offset_bytes",
    )
    assert rows(releases_df.selectExpr(*columns)) == [
        (0, 5_000_007, 60, b"+0100"),
        (1, 5_000_007, -210, b"-0330"),
        (2, 5_000_007, 0, b"-0000"),
        (3, 5_000_007, 0, b"+0000"),
        (4, 0, 120, b"+0200"),
        (5, None, None, None),
    ]


def test_entries_with_duplicate_names_are_renamed_not_dropped(objects):
    entries = [
        b.make_entry(b"a", 1),
        b.make_entry(b"a", 1),
        b.make_entry(b"a", 2, "dir"),
        b.make_entry(b"A", 3),
    ]
    entries_df = objects("directory", b.make_directory(9, *entries)).select(
        inline("entries")
    )
    renamed = (b"a_" + digest(1)[:10].encode(), "file")
    assert rows(entries_df.select("name", "type")) == [
        (b"A", "file"),
        (b"a", "dir"),
        renamed,
        renamed,
    ]


def test_alias_edges_keep_alias_name_and_review_filter_uses_resolved_branch(objects):
    snapshots_df = objects(
        "snapshot",
        b.make_snapshot(
            9,
            b.make_branch(b"refs/heads/main", 1),
            b.make_branch(b"refs/pull/7", 2),
            b.make_branch(b"HEAD", b"refs/heads/main"),
            b.make_branch(b"refs/remotes/HEAD", b"HEAD"),
            b.make_branch(b"latest", b"refs/pull/7"),
            b.make_branch(b"loop", b"loop"),
            b.make_branch(b"dangling", b"nowhere"),
            b.make_branch(b"null", None),
        ),
    )
    main_edges = [
        (node("rev", 1), name)
        for name in (b"HEAD", b"refs/heads/main", b"refs/remotes/HEAD")
    ]
    review_edges = [(node("rev", 2), name) for name in (b"latest", b"refs/pull/7")]
    assert rows(
        build_object_edges(snapshots_df, "snapshot").select("dst", "name")
    ) == sorted(main_edges + review_edges)
    filtered_df = snapshots_df.withColumn("branches", without_reviews(col("branches")))
    assert (
        rows(build_object_edges(filtered_df, "snapshot").select("dst", "name"))
        == main_edges
    )
    assert rows(filtered_df.select(size("branches"))) == [(6,)]


def test_masking_handles_large_id_list_and_hot_key(journal, frame, as_if_large):
    messages = [("content", b.make_content("empty"))] * 30 + [
        ("origin_visit_status", b.make_visit_status(URL)),
        ("origin_visit_status", b.make_visit_status("elsewhere", snapshot=digest(1))),
        ("skipped_content", {"status": "absent"}),
    ]
    masked_ids = [
        node("cnt", "empty"),
        node("cnt", "empty"),
        node("ori", URL),
        node("snp", 1),
    ]
    validated_df = validate_messages(
        journal(messages), frame([(node_id,) for node_id in masked_ids], "line string")
    )
    errors = [error for _, error in rows(validated_df.select("log_offset", "fault"))]
    assert errors == ["masked"] * 31 + [None, None]


def test_staging_deduplicates_to_first_valid_message_but_keeps_all_persons(
    frame, tmp_path
):
    messages = [
        b.make_message("release", 1, "{", key="k"),
        b.make_message("release", 2, "{", key="k"),
        b.make_message(
            "release", 4, b.make_release(1, author=b.person(b"Second")), key="k"
        ),
        b.make_message(
            "release", 3, b.make_release(1, author=b.person(b"First")), key="k"
        ),
        b.make_message("release", 5, b.make_release(1), key="k", partition=1),
    ]
    validated_df = validate_messages(
        frame(messages, MESSAGE_SCHEMA), object_types=["release"]
    )
    with stage(validated_df, str(tmp_path)) as staged:
        deduplicated_rows = rows(
            staged.objects("release").select("log_offset", "author")
        )
        assert deduplicated_rows == [(3, hashlib.sha256(b"First").digest()), (5, None)]
        assert rows(staged.persons().select("fullname")) == [(b"First",), (b"Second",)]
        assert rows(staged.rejects().select("log_offset", "raw_value")) == [
            (1, "{"),
            (2, "{"),
        ]
    assert not list(tmp_path.iterdir())

    with stage(validated_df) as staged:
        assert not rows(staged.persons())
        assert rows(staged.rejects().select("log_offset", "raw_value")) == [
            (1, None),
            (2, None),
        ]


def test_long_alias_chain_resolves_within_time_limit(journal):
    aliases = [
        b.make_branch(b"alias%d" % n, b"alias%d" % (n + 1)) for n in range(40_000)
    ]
    snapshot = b.make_snapshot(1, *aliases, b.make_branch(b"alias40000", "tip"))
    snapshots_df = repair_messages(
        filter_valid_messages(validate_messages(journal([("snapshot", snapshot)]))),
        "snapshot",
    )
    start_time = time.monotonic()
    edge_counts_df = build_object_edges(snapshots_df, "snapshot").groupBy("dst").count()
    assert rows(edge_counts_df) == [(node("rev", "tip"), 40_001)]
    assert time.monotonic() - start_time < 20
