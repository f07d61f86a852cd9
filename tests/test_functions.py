"""Test column expressions against plain Python. The malformed byte strings are synthetic."""

import base64
import hashlib
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import array, col, lit, struct, unix_micros

from graphlake.functions import binary, dates, ids, text
from tests.builders import digest, node


def evaluate(frame, values, data_type, column) -> dict:
    result = (
        frame([(value,) for value in values], f"x {data_type}").select(column).toArrow()
    )
    return dict(zip(values, result.column(0).to_pylist(), strict=True))


def test_base64_has_no_line_breaks(frame):
    values = [b"", b"\xff", b"n" * 57, b"n" * 58, b"n" * 500]
    encoded = evaluate(frame, values, "binary", binary.to_base64("x"))
    assert encoded == {value: base64.b64encode(value).decode() for value in values}


def test_to_text_replaces_invalid_utf8_like_python(frame):
    rng = random.Random(0)
    alphabet = b"a%?\x80\xa0\xc3\xe2\xed\xf0\xf4\x9f"
    values = list({bytes(rng.choices(alphabet, k=6)) for _ in range(500)})
    expected = {
        value: value.decode(errors="replace").replace("\ufffd", "?") for value in values
    }
    assert evaluate(frame, values, "binary", binary.to_text("x")) == expected


def test_to_text_preserves_literal_replacement_character(frame):
    expected = {b"\xef\xbf\xbd\xff%FD%25": "\ufffd?%FD%25", None: None}
    assert evaluate(frame, expected, "binary", binary.to_text("x")) == expected


def test_pseudonymize_truncates_by_bytes_not_characters(frame):
    names = ["", "x" + "å" * 20000]
    expected = {name: hashlib.sha256(name.encode()[:32000]).digest() for name in names}
    assert (
        evaluate(frame, names, "string", binary.pseudonymize_fullname("x")) == expected
    )


def test_git_hash_of_empty_tree(frame):
    expected = {b"": "4b825dc642cb6eb9a060e54bf8d69288fbee4904"}
    assert (
        evaluate(frame, expected, "binary", binary.git_object_hash("tree", "x"))
        == expected
    )


def test_parse_offset_minutes(frame):
    expected = {
        b"+0100": 60,
        b"+0200": 120,
        b"-0000": 0,
        b"-0330": -210,
        b"-0030": -30,
        None: None,
    }
    expected |= dict.fromkeys(
        [b"", b"UTC", b"+05:30", b"--700", b"+0100\n", b"\xff0100"], 0
    )
    assert (
        evaluate(frame, expected, "binary", dates.parse_offset_minutes("x")) == expected
    )


def test_out_of_range_seconds_fall_back_to_epoch(frame):
    expected = {-1: -999_995, dates.MAX_SECONDS: dates.MAX_SECONDS * 10**6 + 5}
    expected |= dict.fromkeys(
        [dates.MAX_SECONDS + 1, dates.MIN_SECONDS - 1, 2**63 - 1], 0
    )
    micros = unix_micros(dates.epoch_to_timestamp(col("x"), lit(5)))
    assert evaluate(frame, expected, "bigint", micros) == expected


def test_utc_date_and_local_hour_before_epoch(frame):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    parts = struct(
        dates.utc_date("x").alias("day"), dates.local_hour("x", lit(-60)).alias("hour")
    )
    actual = evaluate(frame, [pre_epoch_ts], "timestamp", parts)
    assert actual[pre_epoch_ts] == {"day": date(1969, 12, 31), "hour": 22}


def test_format_size(frame):
    expected = {0: "0 bytes", 1023: "1023 bytes", 1536: "1 KiB", 2**20 - 1: "1023 KiB"}
    expected |= {33 * 2**40: "33 TiB", 2**63 - 1: "7 EiB"}
    assert evaluate(frame, expected, "bigint", text.format_size("x")) == expected


def test_url_host(frame):
    expected = {"a://u:p@q@Ä.Example:80/x@y": "Ä.example", "plain": "", "x:///path": ""}
    assert evaluate(frame, expected, "string", text.url_host("x")) == expected


def test_file_extension(frame):
    expected = {
        b"a.TAR.Gz": "gz",
        b"..c": "c",
        b"\xff.py": "py",
        b"\n.c": "c",
        "😀.c".encode(): "c",
    }
    expected |= dict.fromkeys([b".profile", b"a.", b"a.c\n", b"a.c++", b""], "")
    assert evaluate(frame, expected, "binary", text.file_extension("x")) == expected


def test_node_ids(frame):
    valid_id = node("rev", 1)
    expected = {valid_id: True}
    expected |= dict.fromkeys(
        [valid_id + "\n", valid_id.upper(), valid_id[:-1], node("xyz", 1)], False
    )
    assert evaluate(frame, expected, "string", ids.is_node_id("x")) == expected
    parts = array(ids.node_kind("x"), ids.node_hash("x"))
    assert evaluate(frame, [valid_id], "string", parts) == {
        valid_id: ["rev", digest(1)]
    }


def test_packed_ids_are_compact_and_lossless(frame):
    edge_cases = [
        digest(1).upper(),
        digest(1) + "\n",
        "a" * 20,
        "61" * 20,
        "0a",
        "a",
        "é",
        "",
    ]
    nodes = [
        f"arc:1:{kind}:{suffix}"
        for kind in ("rev", "dir")
        for suffix in [digest(1), *edge_cases]
    ]
    packed = evaluate(frame, nodes, "string", ids.pack_node_id("x"))
    assert len(set(packed.values())) == len(nodes) and len(packed[node("rev", 1)]) == 24
    kinds = evaluate(
        frame, nodes, "string", ids.packed_node_kind(ids.pack_node_id("x"))
    )
    assert kinds == {node_id: node_id[6:9] for node_id in nodes}
    unpacked = evaluate(
        frame, [*nodes, None], "string", ids.unpack_node_id(ids.pack_node_id("x"))
    )
    assert unpacked == {node_id: node_id for node_id in [*nodes, None]}
