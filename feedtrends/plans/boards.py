"""Board history: running all standing boards into one table, and reading old history files.

History files hold one board per line, written as a Python list literal of
dicts with ``timestamp`` (``datetime.datetime(...)``), ``count`` and a key
field. They are parsed with Python's own syntax tree, never evaluated.
"""

from __future__ import annotations

import ast
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.functions.time import utc_date

# Board kinds of the history files, and the key field each one uses.
KEY_FIELDS = ("hashtag", "text", "sn", "keyword")
FILE_KINDS = ("hashtags", "texts", "screennames", "keywords")

ENTRY_TYPE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("cnt", T.LongType()),
])
PARSED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
])

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _int(node: ast.AST) -> int:
    if isinstance(node, ast.Constant) and type(node.value) is int:
        return node.value
    if (isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub)
            and isinstance(node.operand, ast.Constant) and type(node.operand.value) is int):
        return -node.operand.value
    raise ValueError("not an integer")


def _count(node: ast.AST) -> int:
    n = _int(node)
    if not -(1 << 63) <= n < 1 << 63:
        raise ValueError("over 64 bits")
    return n


def _text(node: ast.AST) -> str:
    """A string with each surrogate pair as the one character it stands for; a lone surrogate is an error."""
    if not (isinstance(node, ast.Constant) and isinstance(node.value, str)):
        raise ValueError("not a string")
    return node.value.encode("utf-16-le", "surrogatepass").decode("utf-16-le")


def _timestamp_us(node: ast.AST) -> int:
    if not (isinstance(node, ast.Call) and not node.keywords
            and isinstance(node.func, ast.Attribute) and node.func.attr == "datetime"
            and isinstance(node.func.value, ast.Name) and node.func.value.id == "datetime"
            and 5 <= len(node.args) <= 7):
        raise ValueError("not a datetime")
    parts = [_int(a) for a in node.args] + [0] * (7 - len(node.args))
    moment = datetime(*parts, tzinfo=timezone.utc)
    delta = moment - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse_board_line(line: str) -> tuple[bool, list[tuple[int, str, int, int]]]:
    """``(ok, entries)`` of one history line; a line that is not one complete literal is not ok."""
    try:
        tree = ast.parse(line.strip(), mode="eval").body
        if not isinstance(tree, ast.List):
            raise ValueError("not a list")
        entries = []
        for pos, item in enumerate(tree.elts):
            if not isinstance(item, ast.Dict) or any(k is None for k in item.keys):
                raise ValueError("not a dict")
            fields = {}
            for k, v in zip(item.keys, item.values):
                if not (isinstance(k, ast.Constant) and isinstance(k.value, str)) or k.value in fields:
                    raise ValueError("bad key")
                fields[k.value] = v
            keys = [f for f in KEY_FIELDS if f in fields]
            if set(fields) != {"timestamp", "count", *keys} or len(keys) != 1:
                raise ValueError("unexpected fields")
            entries.append((pos, _text(fields[keys[0]]), _timestamp_us(fields["timestamp"]), _count(fields["count"])))
        return True, entries
    except (SyntaxError, ValueError, TypeError, OverflowError, RecursionError, MemoryError):
        return False, []


@F.pandas_udf(PARSED_TYPE)
def _parsed(lines):
    import pandas as pd
    parsed = [parse_board_line(x) if x is not None else (False, []) for x in lines]
    return pd.DataFrame({
        "ok": [p[0] for p in parsed],
        "entries": [[{"position": e[0], "key": e[1], "ts_us": e[2], "cnt": e[3]} for e in p[1]]
                    for p in parsed],
    })


# The optimizer copies deterministic functions into filters, which would parse every line twice.
_parse_lines = _parsed.asNondeterministic()


def parse_board_log(board_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Board entries ``file, line_no, position, kind, key, ts, cnt`` and the lines that do not parse."""
    kind = F.regexp_extract(F.col("file"), r"(hashtags|texts|screennames|keywords)\.txt$", 1)
    parsed = board_log.select("file", "line_no", kind.alias("kind"), _parse_lines(F.col("line")).alias("p"))
    entries = parsed.filter("p.ok").select("file", "line_no", "kind", F.explode("p.entries").alias("e"))
    rows = entries.select("file", "line_no", F.col("e.position").alias("position"),
                          F.when(F.col("kind") != "", F.col("kind")).alias("kind"),
                          F.col("e.key").alias("key"), F.timestamp_micros("e.ts_us").alias("ts"),
                          F.col("e.cnt").alias("cnt"))
    bad = parsed.filter(~F.col("p.ok")).select("file", "line_no")
    return rows, bad


def trend_series(entries: DataFrame) -> DataFrame:
    """One series per ``(kind, key)``: its ``(ts, cnt)`` points sorted by time, then count."""
    return entries.groupBy("kind", "key").agg(
        F.array_sort(F.collect_list(F.struct("ts", "cnt"))).alias("points"))


def snapshot_history(boards: dict[str, DataFrame]) -> DataFrame:
    """Union of boards ``window_end, key, cnt, rank`` tagged with their kind."""
    out = None
    for kind, board in boards.items():
        rows = board.select(F.lit(kind).alias("kind"), "window_end", "key", "cnt", "rank")
        out = rows if out is None else out.unionByName(rows)
    return out


def write_history(history: DataFrame, path: str) -> None:
    """Append boards, partitioned by kind and day of ``window_end``, under the number of this run.

    Readers take each board from the newest run that wrote it, so a board
    written again replaces its former rows and no others.
    """
    (history.withColumns({"day": utc_date(F.col("window_end")), "run": F.lit(time.time_ns())})
     .repartition("kind", "day")
     .write.mode("append").partitionBy("kind", "day").parquet(path))


def read_history(spark, path: str) -> DataFrame:
    """The newest rows of every board."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy("kind", "window_end").agg(F.max("run").alias("run"))
    return rows.join(newest, ["kind", "window_end", "run"]).select("kind", "window_end", "key", "cnt", "rank")
