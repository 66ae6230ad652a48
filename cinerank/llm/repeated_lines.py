"""Lines that many documents repeat, such as menus and licences: counted in sorted runs of line hashes, and dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.storage import BROADCAST_ROWS, sorted_buckets, written

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FAN_IN = 2
BATCHES = 4


def line_hash(line: Column, min_chars: int = 1) -> Column:
    """A 64-bit hash of a line without white space at its ends and with A-Z in lower case; null for shorter lines.

    Among a trillion lines, less than one is expected to share a repeated line's hash by chance.
    """
    ascii_only = F.octet_length(line) == F.length(line)
    key = F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, CAPITALS, CAPITALS.lower())), F.lit(SPACES))
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


class LineRuns:
    """In how many documents each line occurs, kept in sorted runs on disk.

    Each batch adds a run of its own counts.  When a level has ``FAN_IN`` runs,
    they are merged into one of the next level, so a line is rewritten once per
    level however many batches come.  Runs are bucketed and sorted by hash:
    merging them, or looking lines up in them, moves none of their rows.
    """

    def __init__(self, spark: SparkSession, enough: int):
        self.spark, self.enough = spark, enough
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Count a batch of documents: one row with ``line`` for each of a document's distinct lines.

        Lines that earlier batches already found in enough documents are left out by a merge anti-join.
        """
        counts = lines.where("line IS NOT NULL").groupBy("line").agg(F.count("*").alias("documents"))
        if self.levels:
            counts = counts.join(self.repeated(), "line", "left_anti")
        run, level = sorted_buckets(counts, "line", "line-run"), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_IN:
                return
            run = sorted_buckets(self._merged(self.levels[level]), "line", "line-run")
            self.levels[level] = []
            level += 1

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        found = runs[0]
        for run in runs[1:]:
            both = F.coalesce(found["documents"], F.lit(0)) + F.coalesce(run["documents"], F.lit(0))
            found = found.join(run, "line", "full").select("line", both.alias("documents"))
        return found

    def repeated(self) -> DataFrame:
        """(line, documents) of the lines found in enough documents; their counts may stop there."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= self.enough)


def _places(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line is repeated.

    A table of repeated lines that is too long to broadcast is joined by hash,
    but for its most frequent lines: those are few, and each may fill a task.
    """
    total = repeated.agg(F.count("*").alias("n"), F.sum("documents").alias("documents")).first()
    if total.n <= BROADCAST_ROWS:
        return lines.join(F.broadcast(repeated.select("line")), "line", "left_semi")
    frequent = F.col("documents") > total.documents // BROADCAST_ROWS
    often = F.broadcast(repeated.where(frequent).select("line"))
    rest = lines.join(often, "line", "left_anti").join(repeated.where(~frequent).select("line"), "line", "left_semi")
    return lines.join(often, "line", "left_semi").union(rest)


def without_repeated_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line that occurs in at least ``min_documents`` documents, in all of them.

    Lines end at line feeds and are compared without white space at their ends
    and with A-Z in lower case; lines that are then shorter than ``min_chars``
    stay.  ``documents`` has ``doc_id`` and ``text``; other columns are
    ignored.  The result has ``doc_id``, ``text`` (the lines that stay), ``n_lines``
    (before) and ``n_dropped``.  A null or empty text is one empty line.  Every
    row counts as a document, rows that repeat included.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("of"), F.split("text", "\n", -1).alias("lines"))
    batch = F.pmod(F.monotonically_increasing_id(), F.lit(BATCHES)).cast("int").alias("batch")
    hashes = written(docs.select(
        batch, "doc_id", "of", F.transform("lines", lambda line: line_hash(line, min_chars)).alias("hashes")), "line-hashes", "batch")

    runs = LineRuns(spark, min_documents)
    for number in range(BATCHES):
        runs.add(hashes.where(F.col("batch") == number).select(F.explode(F.array_distinct("hashes")).alias("line")))

    places = _places(hashes.select("doc_id", "of", F.posexplode("hashes").alias("place", "line")),
                     written(runs.repeated(), "repeated-lines"))
    dropped = places.groupBy("doc_id", "of").agg(F.collect_set("place").alias("dropped"))
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (docs["of"] == dropped["of"])
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(kept, lambda place: F.get("lines", place))), "\n")
    n_lines = F.size("lines").cast("long")
    n_kept = F.when(F.col("dropped").isNull(), n_lines).otherwise(F.size(kept).cast("long"))
    return docs.join(dropped, same, "left").select(
        docs["doc_id"], text.alias("text"), n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
