"""First-day reactions over several batches and a stop, on made-up posts with late and repeated deliveries."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from feedtrends.jobs.streams import stream_first_day_reactions
from feedtrends.session import scratch_path
from feedtrends.sources.topic import ENVELOPE_SCHEMA

START, DAY = datetime(2026, 3, 2), timedelta(days=1)


def _record(offset: int, at: datetime, post: dict) -> tuple:
    return (None, bytearray(json.dumps({"text": "made up", **post}).encode()), "feed", 0, offset, at, 0)


def test_each_post_is_reported_once_across_batches(spark):
    pick = random.Random(3)
    posts = []
    for i in range(400):
        target = pick.randrange(i) if i and pick.random() < 0.7 else None
        links = {"retweeted_status": {"id": target}} if i % 2 else {"in_reply_to_status_id": target}
        posts.append((START + timedelta(minutes=20 * i), {"id": i, **(links if target is not None else {})}))
    # Delivered again at once, days later, and once more with an earlier time that comes a little late.
    again = [(at + timedelta(days=d), post) for at, post in posts[::7] for d in (0, 2)]
    rows = sorted([*posts, *again], key=lambda r: r[0])
    files = [rows[i:i + 120] for i in range(0, len(rows), 120)]
    files[1].append((files[0][-1][0] - timedelta(minutes=5), files[0][-1][1]))
    base, offset = scratch_path(spark, "reactions-test"), 0
    delivered = []
    for i, part in enumerate(files):
        records = [_record(offset + k, at, post) for k, (at, post) in enumerate(part)]
        offset += len(part)
        delivered += part
        spark.createDataFrame(records, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        if i % 2:  # the stream stops and resumes after every second file
            stream = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
            got = stream_first_day_reactions(spark, "", stream, f"{base}/out").collect()
    if len(files) % 2:
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{base}/in")
        got = stream_first_day_reactions(spark, "", stream, f"{base}/out").collect()

    first = {}
    for at, post in delivered:
        first[post["id"]] = min(first.get(post["id"], (at, post)), (at, post), key=lambda r: r[0])
    end = max(at for at, _ in delivered) - timedelta(minutes=10)

    def reactions(i, at, link):
        return sum(link(post) == i and at <= t < at + DAY for t, post in first.values())

    want = [(i, at, reactions(i, at, lambda p: p.get("retweeted_status", {}).get("id")), reactions(i, at, lambda p: p.get("in_reply_to_status_id")))
            for i, (at, _) in first.items() if at + DAY <= end]
    assert sorted(tuple(r) for r in got) == sorted(want) and len(want) > 200
