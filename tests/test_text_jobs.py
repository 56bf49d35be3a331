"""Text jobs against direct Python statements of the same rules, over the small capture's posts."""

from __future__ import annotations

import json
import re
from html.entities import name2codepoint

import pytest

from feedtrends.jobs import boards, posts
from feedtrends.sources.tables import read_table

REF = re.compile(r"&#([0-9]{1,7});|&#[xX]([0-9a-fA-F]{1,6});|&([A-Za-z][A-Za-z0-9]*);")


def _unescape(text: str, numeric: bool = True) -> str:
    def one(m: re.Match) -> str:
        if m.group(3) is not None:
            cp = name2codepoint.get(m.group(3))
            return chr(cp) if cp is not None else m.group(0)
        if not numeric:
            return m.group(0)
        cp = int(m.group(1)) if m.group(1) is not None else int(m.group(2), 16)
        return chr(cp) if cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else m.group(0)
    return REF.sub(one, text)


def _posts(spark, small_dir):
    out = {}
    for r in read_table(spark, small_dir, "feed_records").collect():
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except (TypeError, ValueError, UnicodeDecodeError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("text"), str):
            out[(r["topic"], r["partition"], r["offset"])] = obj
    return out


@pytest.fixture(params=["small", "odd"])
def capture(request, small_dir):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


def test_decode_entities_matches_python(spark, capture):
    want = {k: _unescape(o["text"]) for k, o in _posts(spark, capture).items()}
    got = {(r["topic"], r["partition"], r["offset"]): r["text_decoded"]
           for r in posts.decode_entities(spark, capture).collect()}
    assert got == want


def test_drop_replies_matches_python(spark, capture):
    small_dir = capture
    want = {}
    for k, o in _posts(spark, small_dir).items():
        cleaned = _unescape(o["text"].replace("\n", " ").replace("\r", " "), numeric=False)
        if not cleaned.startswith("@"):
            want[k] = cleaned
    got = {(r["topic"], r["partition"], r["offset"]): r["text"] for r in posts.drop_replies(spark, small_dir).collect()}
    assert got == want


def test_trend_series_regroups_entries(spark, small_dir):
    entries = boards.board_log_import(spark, small_dir).collect()
    want = {}
    for e in entries:
        want.setdefault((e["kind"], e["key"]), []).append((e["ts"], e["cnt"]))
    got = {(r["kind"], r["key"]): [(p["ts"], p["cnt"]) for p in r["points"]]
           for r in boards.trend_series(spark, small_dir).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_history_lines_join_surrogate_pairs_and_refuse_what_does_not_fit():
    from feedtrends.plans.boards import parse_board_line

    def line(key: str, count: int) -> str:  # a board of one entry, made up for the test
        return f"[{{'timestamp': datetime.datetime(2026, 1, 1, 0, 0), 'count': {count}, 'hashtag': '{key}'}}]"

    assert parse_board_line(line(r"\ud83d\ude00", 2)) == (True, [(0, chr(0x1F600), 1767225600000000, 2)])
    assert parse_board_line(line(r"\ud83d", 2)) == (False, [])
    assert parse_board_line(line("a", 1 << 63)) == (False, [])


def test_verbose_lines_leave_missing_fields_empty(spark, tmp_path):
    from feedtrends.jobs.posts import render_posts

    value = '{"id": 7, "text": "hi", "user": {"id": 1, "screen_name": "ann"}}'  # a made-up post without location
    (spark.sql("SELECT CAST('1' AS BINARY) key, 'feed' topic, 0 partition, 0L offset, "
               "TIMESTAMP '2026-01-01 00:00:00' timestamp, 0 timestampType")
     .selectExpr("key", f"CAST('{value}' AS BINARY) value", "topic", "partition", "offset", "timestamp", "timestampType")
     .write.parquet(str(tmp_path / "feed_records.parquet")))
    lines = {r["layout"]: r["line"] for r in render_posts(spark, str(tmp_path)).collect()}
    assert lines["oneline"] == "ann hi"
    assert lines["verbose"] == "-- ann () on \nhi\n"


def test_render_posts_layouts(spark, capture):
    lines = {}
    for r in posts.render_posts(spark, capture).collect():
        lines.setdefault((r["topic"], r["partition"], r["offset"]), {})[r["layout"]] = r["line"]
    want = _posts(spark, capture)
    assert lines.keys() == want.keys()
    for k, post in want.items():
        user = post.get("user") or {}
        name, text = user.get("screen_name") or "", _unescape(post["text"])
        assert lines[k]["oneline"] == f"{name} {text}"
        assert lines[k]["verbose"] == (f"-- {name} ({user.get('location') or ''}) on {post.get('created_at') or ''}\n"
                                       f"{text}\n")
        assert json.loads(lines[k]["json"])["text"] == text
