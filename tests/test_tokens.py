"""The tokeniser on edge cases and against Java's split rule on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.functions.tokens import split_tokens, token_count
from tallyline.operators.tokenize import explode_tokens

EDGE_CASES = [
    ("a,b,a", ["a", "b", "a"]),
    ("a,,a", ["a", "", "a"]),
    (",a", ["", "a"]),
    ("a,,", ["a"]),
    (",,", []),
    ("", [""]),
    ("a, A", ["a", " A"]),
    ("a,\n", ["a", "\n"]),
    (None, None),
    ("hi!,!,?", ["hi!", "!", "?"]),
    (" , ,", [" ", " "]),
]


def java_split(line):
    """Java's String.split(",") with its trailing-empty rule."""
    if line is None:
        return None
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_CASES)], "i INT, line STRING")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    for i, (_, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, EDGE_CASES[i]


def test_positions_and_counts(spark):
    df = spark.createDataFrame([(1, ",a,,b,,"), (2, ",,"), (3, None), (4, "")], "n INT, line STRING")
    rows = sorted(tuple(r) for r in explode_tokens(df, "line", keep=("n",), with_pos=True).collect())
    assert rows == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (4, 1, "")]
    counts = {r.n: r.c for r in df.select("n", token_count("line").alias("c")).collect()}
    assert counts == {1: 4, 2: 0, 3: 0, 4: 1}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="a, \n\té\U0001f600", max_size=8), min_size=1, max_size=40))
def test_matches_java_split(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line)
        if got[i]:
            assert ",".join(got[i]) == line.rstrip(",") or line == ""


def test_payload_decoding_replaces_bad_bytes(spark):
    from tallyline.functions.tokens import payload_is_valid, payload_text

    # Made-up payloads: a stray byte, a cut multibyte character and a null tombstone.
    rows = [(1, b"a,b"), (2, bytes([0x61, 0xFF, 0x62])), (3, b"\xe2\x82"), (4, None)]
    df = spark.createDataFrame(rows, "k INT, value BINARY")
    got = {r.k: (r.t, r.ok) for r in df.select("k", payload_text("value").alias("t"),
                                                 payload_is_valid("value").alias("ok")).collect()}
    assert got == {1: ("a,b", True), 2: ("a\ufffdb", False), 3: ("\ufffd", False), 4: (None, False)}
