"""TF-IDF features as long-form postings.

A document's vector is stored as rows ``(movie_id, term, weight)`` rather than
as one wide vector.  Postings make cosine an equi-join on the term followed by
a sum, keep only non-zero weights, and let the same code serve the exact term
space (the term itself) and the hashed space (16,384 buckets, as MLlib's
``HashingTF`` computes them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import remove_stop_words, stop_words, tokenize, word_ngrams

MIN_DOC_FREQ = 5
NUM_BUCKETS = 1 << 14


def token_arrays(docs: DataFrame, words: tuple[str, ...] | list[str] | None = None,
                 text_col: str = "text", id_col: str = "movie_id") -> DataFrame:
    """(id, tokens): lower-cased white-space tokens with stop words removed."""
    words = stop_words("russian") if words is None else words
    return docs.select(id_col, remove_stop_words(tokenize(F.col(text_col)), words).alias("tokens"))


def term_arrays(docs: DataFrame, n: int = 1, words=None, text_col: str = "text",
                id_col: str = "movie_id") -> DataFrame:
    """(id, terms): tokens for n=1, space-joined word n-grams otherwise."""
    tokens = token_arrays(docs, words, text_col, id_col)
    return tokens.select(id_col, word_ngrams(F.col("tokens"), n).alias("terms"))


def positions(arrays: DataFrame, array_col: str, value_name: str, id_col: str = "movie_id") -> DataFrame:
    """One row per array element with its 1-based position."""
    return (arrays.select(id_col, F.posexplode(array_col).alias("pos", value_name))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("position"), value_name))


def term_counts(terms: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """(id, term, tf) from (id, terms) arrays."""
    return (terms.select(id_col, F.explode("terms").alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def hashed_bucket_counts(terms: DataFrame, num_buckets: int = NUM_BUCKETS,
                         id_col: str = "movie_id") -> DataFrame:
    """(id, bucket, tf): term counts hashed into buckets by MLlib's ``HashingTF``.

    ``HashingTF`` hashes each term's UTF-8 bytes with 32-bit MurmurHash3 (seed 42)
    and takes a non-negative modulo; its sparse output is unpacked into postings.
    """
    from pyspark.ml.feature import HashingTF

    hashed = HashingTF(inputCol="terms", outputCol="_vec", numFeatures=num_buckets).transform(terms)
    packed = F.unwrap_udt(F.col("_vec"))
    return (hashed.select(id_col, F.explode(F.arrays_zip(packed["indices"].alias("bucket"),
                                                       packed["values"].alias("tf"))).alias("p"))
            .select(id_col, F.col("p.bucket").cast("int").alias("bucket"),
                    F.col("p.tf").cast("long").alias("tf")))


def idf_weights(counts: DataFrame, n_docs: DataFrame, term_col: str = "term",
                min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(term, df, idf): idf = ln((N+1)/(df+1)) when df >= min_doc_freq, else 0.

    ``n_docs`` is a one-row frame ``(n_docs)``; it enters as a scalar subquery.
    """
    return idf_of(counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("df")), n_docs, term_col, min_doc_freq)


def idf_of(df: DataFrame, n_docs: DataFrame, term_col: str = "term", min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """As :func:`idf_weights`, from document frequencies (term, df)."""
    n = n_docs.select("n_docs").scalar().cast("double")
    return (df.select(term_col, F.col("df").cast("long").alias("df"),
                    F.when(F.col("df") >= min_doc_freq,
                           F.log((n + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0))
                    .alias("idf")))


def document_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def unit_weights(counts: DataFrame, idf: DataFrame, term_col: str = "term",
                 id_col: str = "movie_id") -> DataFrame:
    """(id, term, weight): tf*idf scaled to unit length, zero weights dropped.

    Terms unknown to ``idf`` weigh 0.  The idf table is a join, not a broadcast
    of a fixed size: adaptive execution broadcasts it when its measured size is
    small and falls back to a shuffle join otherwise.
    """
    x = (counts.join(idf.select(term_col, "idf"), term_col, "inner")
         .select(id_col, term_col, (F.col("tf") * F.col("idf")).alias("x"))
         .filter(F.col("x") > 0))
    norm = F.sqrt(F.sum(F.col("x") * F.col("x")).over(Window.partitionBy(id_col)))
    return x.select(id_col, term_col, (F.col("x") / norm).alias("weight"))


def vectorize(docs: DataFrame, idf: DataFrame, n: int = 1, hashed: bool = False,
              words=None, text_col: str = "text", id_col: str = "movie_id",
              num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Apply a fitted idf table to any texts: (id, term or bucket, weight)."""
    terms = term_arrays(docs, n, words, text_col, id_col)
    if hashed:
        counts = hashed_bucket_counts(terms, num_buckets, id_col)
        return unit_weights(counts, idf, "bucket", id_col)
    return unit_weights(term_counts(terms, id_col), idf, "term", id_col)


def fit_idf(docs: DataFrame, n: int = 1, hashed: bool = False, words=None,
            min_doc_freq: int = MIN_DOC_FREQ, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Fit an idf table on a corpus of (movie_id, text); N counts every document."""
    terms = term_arrays(docs, n, words)
    if hashed:
        counts = hashed_bucket_counts(terms, num_buckets)
        return idf_weights(counts, document_count(docs), "bucket", min_doc_freq)
    return idf_weights(term_counts(terms), document_count(docs), "term", min_doc_freq)


def refreshed_idf(idf: DataFrame, before: DataFrame, after: DataFrame, n: int = 1, words=None,
                  min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """The idf table of the documents ``after``, from the one fitted on the documents ``before``.

    Only documents that are new, gone or changed are tokenized: their terms are
    added to the saved document frequencies or taken off them.  The result
    equals a full fit; terms that no document holds any more are dropped.
    """
    def counted(docs: DataFrame, others: DataFrame, sign: int) -> DataFrame:
        changed = docs.select("movie_id", "text").exceptAll(others.select("movie_id", "text"))
        terms = term_arrays(changed, n, words).select(F.explode(F.array_distinct("terms")).alias("term"))
        return terms.groupBy("term").agg((F.count(F.lit(1)) * sign).alias("df"))

    parts = idf.select("term", "df").unionByName(counted(after, before, 1)).unionByName(counted(before, after, -1))
    frequencies = parts.groupBy("term").agg(F.sum("df").alias("df")).filter("df > 0")
    return idf_of(frequencies, document_count(after), "term", min_doc_freq)


def corpus_vectors(docs: DataFrame, n: int = 1, hashed: bool = False, words=None,
                   min_doc_freq: int = MIN_DOC_FREQ) -> tuple[DataFrame, DataFrame]:
    """(idf table, unit postings) of a corpus, sharing one term-count plan."""
    terms = term_arrays(docs, n, words)
    if hashed:
        counts = hashed_bucket_counts(terms)
        idf = idf_weights(counts, document_count(docs), "bucket", min_doc_freq)
        return idf, unit_weights(counts, idf, "bucket")
    counts = term_counts(terms)
    idf = idf_weights(counts, document_count(docs), "term", min_doc_freq)
    return idf, unit_weights(counts, idf, "term")


def lemmatize_tokens(tokens: DataFrame, lemmas: DataFrame, id_col: str = "movie_id",
                     array_col: str = "tokens") -> DataFrame:
    """Replace tokens by their lemmas from a (form, lemma) table; unknown words pass.

    Tokens are exploded with their position, left-joined to the lemma table and
    collected back in position order per document.  A form with several lemmas
    takes the least one, so the result is deterministic.
    """
    table = lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))
    exploded = tokens.select(id_col, F.posexplode(array_col).alias("pos", "form"))
    joined = exploded.join(table, "form", "left").select(
        id_col, "pos", F.coalesce("lemma", "form").alias("word"))
    regrouped = (joined.groupBy(id_col)
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_w"))
                 .select(id_col, F.transform("_w", lambda x: x["word"]).alias(array_col)))
    return (tokens.select(id_col).join(regrouped, id_col, "left")
            .select(id_col, F.coalesce(array_col, F.array().cast("array<string>")).alias(array_col)))


def catalog_fingerprint(table: DataFrame, columns: list[str] | None = None) -> Column:
    """An order-independent fingerprint of a table's rows, as one aggregate column."""
    cols = columns or table.columns
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"),
                       F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).cast("string"))
