"""Generator for a small random archive covering the edge cases that the schemas allow.

Includes cycles of all kinds, long chains, dangling and mistyped targets, duplicate rows, nulls
and invalid UTF-8. All people, URLs and corrupted messages are synthetic test data.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count

from tests import builders as b
from tests.builders import b64, digest, node

URLS = [
    *(f"https://hub.example/team/project-{n}" for n in range(14)),
    "HTTPS://User:x@y@Hub.Example:8080/Ünï",
    "svn://ÀB.example",
    "no-scheme.example/a://b",
    "plain",
    "12",
    "",
]
PEOPLE = [
    *(f"Person Number{n} <p{n}@mail.example>".encode() for n in range(5)),
    b"",
    b"Lat\xedn One",
    ("x" + "å" * 16500).encode(),
]
TEXTS = [
    None,
    b"",
    b"Fix it",
    b'  fixed, "at last"\r\n\\ \n',
    b"12 \xff\xfeADD more",
    b"cut \xe2\x82 but \xef\xbf\xbd is real %FD",
    b"\x00#",
    b"m" * 99_999,
    b"m" * 100_000,
]
FILE_NAMES = [
    *(f"file{n}.C".encode() for n in range(4)),
    *(
        b".profile",
        b"..c",
        b"a.",
        b"a.b.Gz",
        b"a.c\n",
        b"\xff.py",
        b"a.p\xc3\xa9",
        b"a b",
        b"",
    ),
    *(b"n" * 90, b"sub0.", b"sub0/", b"sub0/file0.C", b"\xef\xbf\xbd\xe2\x82"),
]
BRANCH_NAMES = [
    *(
        b"HEAD",
        b"",
        b"refs/heads/main",
        b"refs/headsup",
        b"refs/tags/v1",
        b"refs/pull/1/head",
    ),
    *(b"Refs/pull/2", b"refs/\xff", b"b" * 70),
]
TARGET_TYPES = (
    ["revision"] * 4 + ["release"] * 2 + ["directory", "content", "snapshot", "origin"]
)
# Object count per type. Targets are sampled from a slightly wider range to create dangling references.
SIZES = {"snapshot": 16, "release": 24, "revision": 150, "directory": 50, "content": 30}
DEEP_HISTORY_LENGTH = 90
DEEP_TREE_DEPTH = 14
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Values used to corrupt messages; each is invalid for at least one field type.
INVALID_VALUES = [
    None,
    "n/a",
    "ABCD",
    "abc",
    "",
    12,
    1234,
    1.5,
    True,
    2**31,
    2**63,
    -1,
    [],
    [None],
    {},
]


class EdgeCaseArchive:
    """Generates all twelve tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        contents, blobs = self._contents()
        dataset = {
            "visit_statuses": self._statuses(),
            "snapshot_branches": self._branches(),
            "releases": self._releases(),
            "revisions": self._revisions(),
            "revision_history": self._history(),
            "directory_entries": self._entries(),
            "file_contents": contents,
            "list_lines": self._lists(),
            "origin_rankings": self._rankings(),
        }
        for rows in dataset.values():
            rows += self.random.sample(rows, len(rows) // 6)
            self.random.shuffle(rows)
        journal = self._journal()
        inputs = {
            "journal_messages": journal,
            "consumer_offsets": self._offsets(journal),
        }
        return {**dataset, **inputs, "blob_store": blobs}

    def _any(self, object_type: str) -> int:
        """Return a random object number to hash into an ID. IDs overlap across object types."""
        return self.random.randrange(1, SIZES.get(object_type, 5) + 3)

    def _some(self, items: list, max_count: int) -> list:
        return self.random.sample(items, self.random.randint(0, max_count))

    def _date(self) -> datetime | None:
        typical_date = datetime(2021, 12, 31, 20, tzinfo=UTC) + timedelta(
            hours=self.random.randrange(9) + 24 * self.pick([0, 1, 365, 700]),
            microseconds=7,
        )
        edge_cases = [
            None,
            EPOCH,
            EPOCH - timedelta(days=400.0001),
            datetime(2025, 1, 1, tzinfo=UTC),
        ]
        return self.pick([typical_date] * 12 + edge_cases)

    def _signature(self) -> tuple:
        pseudonyms = [hashlib.sha256(name[:32000]).digest() for name in PEOPLE]
        return (
            self.pick([None, *pseudonyms]),
            self._date(),
            self.pick([None, 0, 330, -480]),
            b"+0",
        )

    def _statuses(self) -> list[tuple]:
        outcomes = ["full"] * 5 + [
            "created",
            "ongoing",
            "partial",
            "failed",
            "not_found",
        ]
        dates = [
            datetime(2022, 12, 30, tzinfo=UTC) + timedelta(days=n / 2) for n in range(8)
        ]
        return [
            (
                url,
                visit,
                date,
                self.pick(outcomes),
                self.pick(snapshot_ids),
                self.pick([None, "git", "hg"]),
            )
            for url in URLS
            for snapshot_ids in [
                [None, *(digest(self._any("snapshot")) for _ in range(3))]
            ]
            for visit in range(1, 12 if url == URLS[0] else 3)
            for date in self._some(dates, 2)
        ]

    def _snapshot(self, names: list[bytes]) -> list[dict]:
        def make_random_branch(name: bytes) -> dict:
            if self.random.random() < 0.4:
                return b.make_branch(name, self.pick([*names, b"missing"]))
            target_type = self.pick(TARGET_TYPES)
            return b.make_branch(name, self._any(target_type), target_type)

        return [make_random_branch(name) for name in names]

    def _long_alias_chain(self) -> tuple[list[bytes], list[dict]]:
        names = [b"HEAD", *(b"step%d" % n for n in range(20))]
        aliases = [
            b.make_branch(name, target)
            for name, target in zip(names, names[1:], strict=False)
        ]
        return names, [*aliases, b.make_branch(names[-1], DEEP_HISTORY_LENGTH)]

    def _branches(self) -> list[tuple]:
        snapshots = {1: self._long_alias_chain()}
        for number in range(2, SIZES["snapshot"]):
            names = [b"HEAD", *self._some(BRANCH_NAMES[1:], 4)]
            snapshots[number] = names, self._snapshot(names)
        return [
            (digest(number), name, branch["target"], branch["target_type"])
            for number, (names, branches) in snapshots.items()
            for name, branch in zip(names, branches, strict=True)
        ]

    def _releases(self) -> list[tuple]:
        targets = {n: (digest(n + 1), "release") for n in range(1, 11)}
        targets |= {11: (digest(5), "revision"), 12: (digest(13), "release")}
        targets |= {
            13: (digest(12), "release"),
            14: (None, "release"),
            15: (digest(99), "release"),
        }
        for number in range(16, SIZES["release"]):
            target_type = self.pick(TARGET_TYPES)
            targets[number] = digest(self._any(target_type)), target_type
        return [
            (
                digest(n),
                self.pick(TEXTS[1:7]),
                self.pick(TEXTS),
                *target,
                *self._signature(),
                None,
            )
            for n, target in targets.items()
        ]

    def _revisions(self) -> list[tuple]:
        return [
            (
                digest(n),
                self.pick(TEXTS[:7] * 3 + TEXTS),
                *self._signature(),
                *self._signature(),
            )
            + (digest(self._any("directory")), "git", self.pick([None, b""]))
            for n in range(1, SIZES["revision"])
            if n not in (3, 120)
        ]

    def _history(self) -> list[tuple]:
        parents = {
            n: [n - 1] + [n - 3] * (n % 10 == 0)
            for n in range(2, DEEP_HISTORY_LENGTH + 1)
        }
        for number in range(DEEP_HISTORY_LENGTH + 2, SIZES["revision"] + 1):
            candidates = [
                *range(max(DEEP_HISTORY_LENGTH + 1, number - 4), number),
                1000 + number,
            ]
            parents[number] = self.random.choices(
                candidates, k=self.pick([0, 1, 1, 1, 2, 3])
            )
        parents |= {
            130: [131],
            131: [130],
            140: [139, 142],
            142: [140],
            147: [147],
            100: [40],
        }
        first_rank = {110: 1}
        return [
            (digest(child), digest(parent), rank)
            for child in parents
            for rank, parent in enumerate(parents[child], first_rank.get(child, 0))
        ]

    def _entries(self) -> list[tuple]:
        children = {n: [n + 1] for n in range(1, DEEP_TREE_DEPTH)}
        for number in range(DEEP_TREE_DEPTH, SIZES["directory"]):
            children[number] = self.random.choices(
                range(number + 1, number + 12), k=number % 3
            )
        # A cycle with two entry points, so the same subtree lists different files depending on the path.
        children |= {20: [22], 21: [22], 22: [20, 21], 30: [30]}
        rows = []
        for number, subdirs in children.items():
            entries = [
                (b"sub%d" % i, "dir", child, 0o40000) for i, child in enumerate(subdirs)
            ]
            entries += [
                (
                    name,
                    "file",
                    self._any("content"),
                    self.pick([0o100644] * 9 + [0o100755, 0, -1]),
                )
                for name in self._some(FILE_NAMES, 4)
            ]
            entries += [(b"same", "file", 1, self.pick([0o100644, 0o100755]))] * (
                number % 2
            )
            entries += [(b"module", "rev", self._any("revision"), 0o160000)] * (
                number % 16 == 0
            )
            entries += [(b"device", "pipe", 1, 0)] * (number % 11 == 0)
            rows += [
                (digest(number), name, kind, digest(n), perms)
                for name, kind, n, perms in entries
            ]
        return rows

    def _contents(self) -> tuple[list[tuple], list[tuple]]:
        contents = []
        blobs = [(digest("no content"), b"stray")]
        for number in range(1, SIZES["content"]):
            fields = b.make_content(
                number, length=number, status=self.pick(["visible", "hidden"])
            )
            contents.append(
                tuple(fields[name] for name in b.ALL_TABLES["file_contents"].columns)
            )
            blobs += [(fields["sha1"], b"x" * self.pick([0, number]))] * (number % 2)
        for data in (b"", b"\xff\x00sound"):
            git_hash = hashlib.sha1(b"blob %d\0%s" % (len(data), data)).hexdigest()
            sha1 = hashlib.sha1(data).hexdigest()
            sha256 = hashlib.sha256(data).hexdigest()
            contents.append((sha1, git_hash, sha256, "00", len(data), "visible"))
            blobs.append((sha1, data))
        return contents, blobs

    def _node_lines(self, count_per_type: int) -> list[str]:
        kinds = {
            "snp": "snapshot",
            "rel": "release",
            "rev": "revision",
            "dir": "directory",
        }
        lines = [
            node("ori", url) for url in self.random.sample(URLS[1:], count_per_type)
        ]
        for kind, object_type in {**kinds, "cnt": "content"}.items():
            lines += [node(kind, self._any(object_type)) for _ in range(count_per_type)]
        base_id = node("rev", 50)
        return [
            *lines,
            "",
            "# note",
            base_id.upper(),
            base_id + " ",
            base_id[:-2],
            base_id + ":x",
        ]

    def _lists(self) -> list[tuple]:
        lists = {
            "masked": self._node_lines(2),
            "subset": self._node_lines(4),
            "lookup": self._node_lines(4),
            "origins": [*URLS[:3], URLS[5].upper(), ""],
            "persons": [
                PEOPLE[0].decode(),
                "",
                PEOPLE[-1].decode(),
                PEOPLE[-1].decode() + "z",
                "?",
            ],
        }
        return [(name, line) for name, lines in lists.items() for line in lines]

    def _rankings(self) -> list[tuple]:
        urls = [*URLS[:9] * 5, *(f"https://elsewhere.example/{n}" for n in range(500))]
        sites = ["hub"] * 3 + ["lab", "registry", "distro", "blog"]
        langs = [None, "Zig", "C", "C", "C", "C"]
        scores = [None, *range(-1, 9)]
        return [
            tuple(map(self.pick, (urls, sites, langs, scores))) for _ in range(1200)
        ]

    def _moment(self) -> dict | None:
        # Includes the last second before the Unix epoch and a timestamp on 1582-10-10.
        seconds = self.pick(
            [
                1_700_000_000,
                0,
                -1,
                -86_401,
                -12219724800,
                253402300799,
                253402300800,
                -(2**63),
            ]
        )
        raw_offset = self.pick(
            [None, None, b"+0530", b"-0000", b"-0199", b"+05:30", b"", b"+0100\n"]
        )
        offset = self.pick([None, 0, 0, -210, 6000, -(2**31)])
        micros = self.pick([0, 500_000, 999_999])
        legacy_fields = {
            "offset": offset,
            "negative_utc": self.pick([None, True, False]),
        }
        return self.pick(
            [None] + [b.make_git_date(seconds, micros, raw_offset, **legacy_fields)] * 5
        )

    def _object(self, topic: str) -> dict:
        url = self.pick(URLS)
        name = self._any(topic)
        text = self.pick(TEXTS[:7] * 4 + TEXTS)
        date = self.pick(
            [
                "2022-12-31T05:30:00+05:30",
                "2022-12-31T00:00:00Z",
                "1969-12-31T23:59:59.5Z",
                "1582-10-10T12:00:00Z",
                "2025-02-28T23:59:59.000001-01:00",
            ]
        )
        people = [None, *map(b.person, PEOPLE)]
        common_fields = {"author": self.pick(people), "date": self._moment()}
        common_fields["message"] = None if text is None else b64(text)
        match topic:
            case "origin":
                return {"url": url}
            case "origin_visit" | "origin_visit_status":
                fields = {
                    "status": self.pick(["created", "full", "partial", "failed"]),
                    "snapshot": self.pick([None, digest(self._any("snapshot"))]),
                    "type": self.pick([None, "git", "git", "true"]),
                }
                return b.make_visit_status(
                    self.pick([url, URLS[0]]), self.pick([1, 2]), date, **fields
                )
            case "snapshot":
                branches = self._snapshot(
                    self.random.choices(BRANCH_NAMES, k=self.pick([0, 2, 7]))
                )
                null_branches = [
                    b.make_branch(b"HEAD", None, "alias"),
                    b.make_branch(b"", 4, None),
                ]
                return b.make_snapshot(name, *self._some(null_branches, 1), *branches)
            case "release":
                target = {
                    "target": self.pick([None, digest(7)]),
                    "target_type": self.pick(TARGET_TYPES),
                }
                return b.make_release(
                    name, **common_fields, **target, synthetic={"id": 1}
                )
            case "revision":
                headers = self.pick([None, [], [{"key": b64(b"k"), "value": ""}] * 2])
                committer_fields = {
                    "committer": self.pick(people),
                    "committer_date": self._moment(),
                }
                parents = self.random.choices([1, 2, 500], k=self.pick([0, 1, 3]))
                return b.make_revision(
                    name,
                    *parents,
                    **common_fields,
                    **committer_fields,
                    extra_headers=headers,
                )
            case "directory":
                names = [
                    b"a",
                    b"a",
                    b"a_" + digest(1)[:10].encode(),
                    *self._some(FILE_NAMES, 3),
                ]
                types = ["file", "file", "dir", "rev", "pipe", "door"]
                entries = [
                    b.make_entry(
                        self.pick(names),
                        self.pick([1, 2, 77]),
                        self.pick(types),
                        self.pick([1, 2]),
                    )
                    for _ in range(self.pick([0, 1, 8]))
                ]
                return b.make_directory(
                    name, *entries, raw_manifest=self.pick([None, "", "1234"])
                )
            case "content":
                return b.make_content(name, status=self.pick(["visible", "hidden"]))
        null_fields = dict.fromkeys(self._some(["sha1", "sha1_git", "length"], 2))
        return b.make_content(
            self.pick([2, 77]), **{"length": -1, "reason": "large", **null_fields}
        )

    def _corrupt(self, value: dict) -> dict | str | None:
        text = json.dumps(value)
        if self.random.random() < 0.25:
            malformed_payloads = [
                None,
                "",
                "null",
                text[:-1],
                text + "}",
                text * 2,
                f"[{text}]",
                f"{text},{text}",
            ]
            return self.pick(
                [
                    *malformed_payloads,
                    text.replace('"', "'"),
                    f" {text}\n",
                    value | {"extra": None},
                ]
            )
        container = value = json.loads(text)
        while True:
            key = self.pick(
                list(container)
                if isinstance(container, dict)
                else range(len(container))
            )
            has_children = (
                isinstance(container[key], dict | list) and len(container[key]) > 0
            )
            if not has_children or self.random.random() < 0.2:
                container[key] = self.pick(INVALID_VALUES)
                return value
            container = container[key]

    def _journal(self) -> list[tuple]:
        topics = [
            "origin",
            "origin_visit",
            "origin_visit_status",
            "snapshot",
            "release",
        ]
        topics += ["revision", "directory", "content", "skipped_content", "Origin"]
        rows = [
            b.make_message(
                "snapshot", 1, b.make_snapshot(40, *self._long_alias_chain()[1])
            )
        ]
        for topic in topics:
            offsets = count(2**60 + 1 if topic == "content" else 100, 7)
            for _ in range(90):
                value = self._object(topic)
                value = self._corrupt(value) if self.random.random() < 0.4 else value
                key = f"key-{self.random.randrange(20)}"
                partition = self.random.randrange(3)
                rows.append(b.make_message(topic, next(offsets), value, key, partition))
        self.random.shuffle(rows)
        return rows

    def _offsets(self, journal: list[tuple]) -> list[tuple]:
        offset_by_partition = {
            (topic, partition): offset for topic, partition, offset, *_ in journal
        }
        offset_by_partition["origin", 9] = 5
        return [
            (
                export_id,
                *partition,
                self.pick([offset, offset, offset + 1, -1001, offset * 2]),
            )
            for export_id in ("weekly", "trial")
            for partition, offset in offset_by_partition.items()
            if self.random.random() < 0.8
        ]
