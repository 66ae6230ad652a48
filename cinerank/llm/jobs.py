"""The operators over the tables of one folder, each with its usual settings.

Every job takes the session and a folder with ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and so on.  Tokenizers come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontamination, language_model, near_duplicates, packing, secret_scan, token_counts, token_files
from cinerank.llm.periodic_runs import periodic_runs
from cinerank.llm.phrases import collocations
from cinerank.llm.repeated_lines import without_repeated_lines
from cinerank.llm import toxicity as toxic_texts
from cinerank.llm.storage import small
from cinerank.llm.tokenizing import tokenizer_path
from cinerank.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """A fixed random part of each document, for holding documents out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(0))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and list, from the files, each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_path(VOCABULARY))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, and where."""
    return decontamination.benchmark_matches(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_path(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer_path(VOCABULARY))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those of known shape, and all places."""
    spans = F.col("found")
    known = F.filter(spans, lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return table(spark, sf_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.described(known), 256).alias("base_sha256"), secret_scan.described(spans).alias("spans"))


def _toxicity_classifier(spark: SparkSession, sf_dir: str, rows: Column):
    labels = table(spark, sf_dir, "labels").where(rows & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return toxic_texts.train(table(spark, sf_dir, "documents").select("doc_id", "text").join(small(labels), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels of four fifths of them."""
    classifier = _toxicity_classifier(spark, sf_dir, _remainder(5) != 0)
    scored = table(spark, sf_dir, "documents").select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), toxic_texts.toxicity(classifier, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a language model of nine tenths of them."""
    documents = table(spark, sf_dir, "documents")
    model = language_model.train(documents.where(_remainder(10) != 0))
    return language_model.score(documents, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their shingles of five words."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), percent=85)


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that hold together best."""
    return collocations(table(spark, sf_dir, "documents"))


def document_runs(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(documents).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("l"),
                                            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                                            F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("l.s")).alias("start"), "l.length", (-F.col("l.p")).alias("period"),
                        F.expr("1000 * l.length div -l.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them hold, as counts and a digest of what stays."""
    return without_repeated_lines(table(spark, sf_dir, "documents"), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on all labels does not reject.

    A null text is scored as an empty one.  Rows that repeat and other columns stay as they are.
    """
    classifier = _toxicity_classifier(spark, sf_dir, F.lit(True))
    return docs.where(toxic_texts.toxicity(classifier, "text") < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its shingles.

    Null and empty texts stay.  Rows without doc_id stay, and other columns are kept as they are.
    """
    dropped = near_duplicates.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(small(dropped.distinct()), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that quote no benchmark item.

    Null and empty texts quote none.  Rows that repeat and other columns stay as they are.
    """
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def with_secrets_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``, if there is one, brought up to date.

    A null text stays null; rows that repeat and other columns stay as they are.
    """
    spans, text = _free_name(docs, "spans"), F.col("text")
    found = docs.withColumn(spans, secret_scan.secret_spans("text"))
    changed = F.size(spans) > 0
    found = found.withColumn("text", secret_scan.redacted(text, F.col(spans)))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(changed, n_chars).otherwise(F.col("n_chars")))
    return found.drop(spans)


def _free_name(df: DataFrame, name: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, in pieces that fill sequences of 2,048 tokens.

    A null or empty text is packed as its end mark alone; other columns are left out.
    """
    return packing.pack_documents(docs, tokenizer_path(VOCABULARY))
