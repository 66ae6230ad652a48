"""JSON array, JSON lines and CSV readers and writers.

Catalog payloads arrive as files that each hold one JSON array of objects.
Such a file cannot be split, so the writer bounds every file to a fixed number
of records; readers then get one task per file and stay parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of monotonically_increasing_id that count rows within one partition.
_ROW_BITS = 33


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    mode: str = "FAILFAST") -> DataFrame:
    """Read files that each hold one JSON array (a multi-line JSON document)."""
    reader = (spark.read.option("multiLine", True).option("mode", mode)
              .option("recursiveFileLookup", True))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    mode: str = "FAILFAST") -> DataFrame:
    """Read a JSON-lines folder, one object per line, with a declared or inferred schema."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(line, record, state) of a JSON-lines folder; no line is lost and none fails the read.

    ``state`` is loaded, empty (the line is ``{}``) or broken (cut off, followed by
    something else, no object, or with values that do not fit the schema).
    """
    # Inside an outer object, text after the record's last brace is noticed as well.
    outer = T.StructType([T.StructField("record", schema), T.StructField("end", T.IntegerType()),
                          T.StructField("unread", T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"record":'), F.col("line"), F.lit(',"end":1}')), outer,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread"})
    whole = F.col("p.record").isNotNull() & F.col("p.end").isNotNull() & F.col("p.unread").isNull()
    state = F.when(is_empty_object(F.col("line")), "empty").when(whole, "loaded").otherwise("broken")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    return lines.select("line", parsed.alias("p")).select("line", "p.record", state.alias("state"))


def is_empty_object(line: Column) -> Column:
    return line.rlike(r"^\s*\{\s*\}\s*$")


def sink_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; ``mode`` is overwrite or errorifexists."""
    df.write.mode(mode).json(path)


def _json_record(df: DataFrame) -> Column:
    # to_json leaves null fields out, so an all-null row becomes {}.
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def sink_json_array(df: DataFrame, path: str, max_records: int = 10000,
                    mode: str = "errorifexists") -> None:
    """Write rows as files of one JSON array each, at most ``max_records`` per file.

    Rows keep their partition; each partition is cut into chunks of bounded size,
    and every chunk becomes one file.  No chunk holds more than ``max_records``
    rows, so no task ever gathers an unbounded group.
    """
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    row_id = F.monotonically_increasing_id()
    chunked = df.select(
        _json_record(df).alias("record"),
        F.shiftright(row_id, _ROW_BITS).alias("part"),
        F.floor((row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))) / F.lit(max_records))
        .cast("long").alias("chunk"),
        (row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("seq"),
    )
    files = (chunked.groupBy("part", "chunk")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "record"))).alias("items"))
             .select(F.concat(F.lit("["),
                              F.array_join(F.transform("items", lambda x: x["record"]), ",\n"),
                              F.lit("]")).alias("value"),
                     F.concat_ws("-", F.col("part").cast("string"),
                                 F.col("chunk").cast("string")).alias("shard")))
    files.write.mode(mode).partitionBy("shard").text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, null_value: str | None = None) -> DataFrame:
    """Read UTF-8 CSV with a header; quoted values may hold commas, quotes and line breaks."""
    reader = (spark.read.option("header", header).option("escape", '"')
              .option("multiLine", True).option("encoding", "UTF-8"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.csv(path)


def sink_csv(df: DataFrame, path: str, null_value: str = "", mode: str = "errorifexists") -> None:
    """Write CSV with a header; quotes are doubled, nulls written as ``null_value``."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").csv(path))
