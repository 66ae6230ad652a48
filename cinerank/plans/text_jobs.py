"""Document and text-feature jobs: documents, tokens, term counts, idf and vectors.

Fitted text models are idf tables saved as Parquet next to their parameters
(n-gram size, minimum document frequency, stop words) and the version of the
catalog documents they were fitted on.  A saved model for the same documents
and parameters is loaded instead of fitted again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import text as tx
from cinerank.operators.history import written_once
from cinerank.plans.context import Catalog
from cinerank.session import new_run_dir, read_marker, write_marker


def top_cast_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).top_cast


def movie_directors(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).directors


def content_documents(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).content_documents


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).search_documents


def search_documents_named(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).search_documents_named


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, position, token) of the content documents."""
    c = Catalog(spark, root)
    return tx.positions(c.content_terms, "terms", "token")


def search_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, position, term): word bigrams of the search documents."""
    c = Catalog(spark, root)
    return tx.positions(c.search_terms, "terms", "term")


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).content_tf


def hashed_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).hashed_content_tf


def idf_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).content_idf


def content_vectors(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).content_vectors


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).search_vectors


def hashed_content_vectors(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).hashed_content_vectors


def lemmatize_documents(docs: DataFrame, lemmas: DataFrame, words=None) -> DataFrame:
    """(movie_id, position, token) of documents with words replaced by their lemmas."""
    tokens = tx.token_arrays(docs, words)
    return tx.positions(tx.lemmatize_tokens(tokens, lemmas), "tokens", "token")


def lemmatized_documents(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, position, token) of the content documents, with words replaced by their lemmas."""
    c = Catalog(spark, root)
    return lemmatize_documents(c.content_documents, c["lemmas"], c.words)


# Text models: name, n-gram size, and the documents they are fitted on.
MODELS = {"content": (1, "content_documents"), "search": (2, "search_documents")}


def documents_version(docs: DataFrame) -> str:
    """An order-independent fingerprint of a document table (one small aggregate)."""
    row = docs.agg(tx.catalog_fingerprint(docs, ["movie_id", "text"]).alias("v")).first()
    return hashlib.sha1((row["v"] or "").encode()).hexdigest()[:16]


def model_params(model: str, words, version: str, min_doc_freq: int = tx.MIN_DOC_FREQ) -> dict:
    n, _ = MODELS[model]
    return {"model": model, "ngram": n, "min_doc_freq": min_doc_freq, "stop_words": list(words),
            "catalog_version": version}


def model_path(store: str, params: dict) -> str:
    key = hashlib.sha1(json.dumps(params, sort_keys=True, ensure_ascii=False).encode()).hexdigest()[:16]
    return f"{store}/{params['model']}/{key}"


def _saved_idf(spark: SparkSession, store: str, params: dict, fit: Callable[[], DataFrame]) -> DataFrame:
    """The idf table saved with these parameters; the first call fits and saves it, parameters beside it."""
    path = model_path(store, params)
    idf = written_once(spark, path, {"idf": fit})["idf"]
    if read_marker(spark, f"{path}/params.json") is None:
        write_marker(spark, f"{path}/params.json", json.dumps(params, ensure_ascii=False))
    return idf


def load_or_fit(spark: SparkSession, c: Catalog, model: str, store: str) -> tuple[DataFrame, dict]:
    """A model's idf table: loaded when saved with the same parameters, else fitted and saved."""
    n, doc_name = MODELS[model]
    docs = getattr(c, doc_name)
    params = model_params(model, c.words, documents_version(docs))
    return _saved_idf(spark, store, params, lambda: tx.fit_idf(
        docs, n, words=c.words, min_doc_freq=params["min_doc_freq"])), params


def refresh_text_model(spark: SparkSession, before: Catalog, after: Catalog, model: str, store: str) -> DataFrame:
    """The model's idf table for the catalog ``after``, made from the one saved for ``before``.

    Only the documents that differ are counted, and the table equals a full
    fit.  It is saved like any other, so :func:`load_or_fit` finds it.
    """
    n, doc_name = MODELS[model]
    idf, _ = load_or_fit(spark, before, model, store)
    old, new = getattr(before, doc_name), getattr(after, doc_name)
    params = model_params(model, before.words, documents_version(new))
    return _saved_idf(spark, store, params, lambda: tx.refreshed_idf(
        idf, old, new, n, before.words, params["min_doc_freq"]))


def fit_text_models(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """(model, term, df, idf) of the content and the search model, saved in ``store``."""
    store = store or new_run_dir(spark, "text-models")
    c = Catalog(spark, root)
    parts = []
    for model in MODELS:
        idf, _ = load_or_fit(spark, c, model, store)
        parts.append(idf.select(F.lit(model).alias("model"), "term", "df", "idf"))
    return parts[0].unionByName(parts[1])


def use_saved_model(spark: SparkSession, c: Catalog, model: str, store: str) -> str:
    """Take a model's idf table and vectors from ``store`` and return the model's version.

    The version is a fingerprint of the parameters and the payload tables, so a
    saved model is found by one scan, without building documents.  If there is
    none, the model is fitted and saved first.
    """
    payloads = [c[name] for name in ("movie_details", "movie_credits", "movie_keywords")]
    prints = [df.agg(tx.catalog_fingerprint(df).alias("v")).first()["v"] for df in payloads]
    params = model_params(model, c.words, " ".join(prints))
    version = hashlib.sha1(json.dumps(params, sort_keys=True, ensure_ascii=False).encode()).hexdigest()[:16]
    names = [f"{model}_idf", f"{model}_vectors"]
    c.use(**written_once(spark, f"{store}/{model}/{version}", {name: partial(getattr, c, name) for name in names}))
    return version
