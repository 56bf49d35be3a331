"""File datasets: Avro, delimited text, part-file selection, latest child and inventories.

Listings come from Spark's ``binaryFile`` source without reading file
contents (the ``content`` column is only read when checksums are asked for),
so a tree of any size is listed by the cluster, not by Spark's driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro file format, addressed by class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_CODECS = ("null", "deflate", "snappy")

_AVRO_TYPES = {
    T.LongType: "long", T.IntegerType: "int", T.StringType: "string", T.DoubleType: "double",
    T.FloatType: "float", T.BooleanType: "boolean", T.BinaryType: "bytes",
}


def avro_schema(schema: T.StructType, name: str = "record") -> str:
    """An Avro schema keeping column order and nullability (nullable columns as unions with null)."""
    fields = []
    for field in schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            avro_type: object = {"type": "long", "logicalType": "timestamp-micros"}
        elif isinstance(field.dataType, T.DateType):
            avro_type = {"type": "int", "logicalType": "date"}
        else:
            avro_type = _AVRO_TYPES[type(field.dataType)]
        fields.append({"name": field.name, "type": ["null", avro_type] if field.nullable else avro_type})
    return json.dumps({"type": "record", "name": name, "fields": fields})


def write_avro(df: DataFrame, path: str, codec: str = "deflate", mode: str = "overwrite") -> None:
    """Write ``df`` as Avro part files with ``codec`` (null, deflate or snappy) and an explicit schema."""
    if codec not in AVRO_CODECS:
        raise ValueError(f"codec must be one of {AVRO_CODECS}")
    spark_codec = "uncompressed" if codec == "null" else codec
    (df.write.format(AVRO).mode(mode).option("compression", spark_codec)
     .option("avroSchema", avro_schema(df.schema)).save(path))


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, T.StructType]:
    """Rows and schema of an Avro file or a directory of part files."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df, df.schema


def jsonl_to_avro(spark: SparkSession, src: str, dst: str, codec: str = "deflate") -> T.StructType:
    """Convert JSON lines to Avro with a schema inferred from all records; returns the schema."""
    df = spark.read.json(src)
    write_avro(df, dst, codec)
    return df.schema


def avro_to_jsonl(spark: SparkSession, src: str, dst: str, compression: str = "none") -> None:
    """Convert Avro to JSON lines, plain or compressed (gzip, for example); binary fields become ISO-8859-1 text."""
    df, schema = read_avro(spark, src)
    cols = [F.decode(F.col(f.name), "ISO-8859-1").alias(f.name) if isinstance(f.dataType, T.BinaryType)
            else F.col(f.name) for f in schema.fields]
    df.select(*cols).write.mode("overwrite").json(dst, compression=compression)


WRITE_MODES = {"create": "errorifexists", "overwrite": "overwrite", "append": "append"}


def read_delimited(spark: SparkSession, path: str, delimiter: str = "\n", encoding: str = "utf-8") -> DataFrame:
    """Records of text files split on ``delimiter``, decoded with ``encoding``: one column ``value``.

    For ASCII-compatible charsets the files are split on the delimiter's
    bytes in parallel and each record's bytes decoded; other charsets
    (UTF-16, UTF-32) are decoded file by file and then split.
    """
    charset = encoding.lower()
    if charset in ("utf-8", "utf8"):
        return spark.read.text(path, lineSep=delimiter)
    if charset in ("iso-8859-1", "latin-1", "latin1", "us-ascii", "ascii"):
        raw = spark.read.text(path, lineSep=delimiter)
        return raw.select(F.decode(F.col("value").cast("binary"), "ISO-8859-1" if "ascii" not in charset
                                   else "US-ASCII").alias("value"))
    files = spark.read.format("binaryFile").load(path)
    text = F.decode(F.col("content"), encoding)
    records = F.split(F.regexp_replace(text, f"{_escape(delimiter)}$", ""), _escape(delimiter))
    return files.select(F.explode(records).alias("value"))


def write_delimited(df: DataFrame, path: str, delimiter: str = "\n", mode: str = "create",
                    column: str = "value") -> None:
    """Write one string column as UTF-8 records joined by ``delimiter`` in create, overwrite or append mode."""
    out = df.select(F.col(column).alias("value"))
    out.write.mode(WRITE_MODES[mode]).option("lineSep", delimiter).text(path)


def list_files(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """``path, rel, length, modificationTime`` (and ``md5``) of every file below ``root``.

    Hidden and bookkeeping files (names starting with ``_`` or ``.``) are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root))
    cols = [F.col("path"), F.col("length"), F.col("modificationTime")]
    if with_content:
        cols.append(F.md5(F.col("content")).alias("md5"))
    listed = files.select(*cols)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.rstrip("/")) + "/", "")
    listed = listed.withColumn("rel", rel)
    return listed.filter(~F.col("rel").rlike(r"(^|/)[._][^/]*$"))


def _escape(text: str) -> str:
    import re
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", text.replace("file://", "").replace("file:", ""))


def part_number(path_col: Column) -> Column:
    return F.regexp_extract(path_col, r"part-(\d+)", 1).cast("int")


def part_files(spark: SparkSession, root: str, parts: list[int] | None = None,
               random_n: int | None = None, seed: int = 0) -> list[str]:
    """Paths of the chosen numbered part files; a named part that is missing raises ``FileNotFoundError``."""
    listed = list_files(spark, root).withColumn("part", part_number(F.col("rel"))).filter(
        F.col("part").isNotNull())
    if parts is not None:
        chosen = listed.filter(F.col("part").isin(list(parts)))
        rows = chosen.select("part", "path").collect()
        missing = sorted(set(parts) - {r["part"] for r in rows})
        if missing:
            raise FileNotFoundError(f"missing parts {missing} under {root}")
        return sorted(r["path"] for r in rows)
    if random_n is not None:
        rows = listed.orderBy(F.rand(seed)).limit(random_n).select("path").collect()
        return sorted(r["path"] for r in rows)
    return sorted(r["path"] for r in listed.select("path").collect())


def latest_child(spark: SparkSession, root: str, depth: int = 1) -> str:
    """The most recently modified child path ``depth`` levels below ``root``.

    A directory's time is that of its newest file; ties go to the smaller
    name. One aggregation per level over the file listing.
    """
    listed = list_files(spark, root).select("rel", "modificationTime")
    prefix = ""
    for _ in range(depth):
        under = listed.filter(F.col("rel").startswith(prefix)) if prefix else listed
        child = F.regexp_extract(F.substring(F.col("rel"), len(prefix) + 1, 1 << 20), r"^([^/]+)", 1)
        best = (under.groupBy(child.alias("child")).agg(F.max("modificationTime").alias("t"))
                .orderBy(F.col("t").desc(), F.col("child").asc()).limit(1).collect())
        if not best:
            raise FileNotFoundError(f"nothing below {root}/{prefix}")
        prefix = f"{prefix}{best[0]['child']}/"
    return f"{root.rstrip('/')}/{prefix.rstrip('/')}"


def file_inventory(spark: SparkSession, root: str, depth: int = 2, checksums: bool = False) -> DataFrame:
    """Per directory down to ``depth`` levels: files and bytes below it, and optionally a checksum.

    A directory's checksum combines its files' paths and MD5 digests with an
    order-independent XOR of 64-bit hashes, so it is computed by partial
    aggregation without gathering a directory's files in one place.
    """
    listed = list_files(spark, root, with_content=checksums)
    parts = F.split(F.col("rel"), "/")
    levels = F.sequence(F.lit(0), F.least(F.lit(depth), F.size(parts) - 1))
    per_dir = listed.select("*", F.explode(levels).alias("level")).withColumn(
        "directory", F.when(F.col("level") == 0, F.lit("."))
        .otherwise(F.array_join(F.slice(parts, 1, F.col("level")), "/")))
    aggs = [F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")]
    if checksums:
        aggs.append(F.lower(F.hex(F.bit_xor(F.xxhash64("rel", "md5")))).alias("checksum"))
    return per_dir.groupBy("directory", "level").agg(*aggs)
