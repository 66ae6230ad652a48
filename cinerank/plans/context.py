"""The catalog and its derived tables as one lazily built set of plans.

``Catalog`` opens the raw payloads and the user lists and declares every
derived table once (cleaned payloads, normalized tables, documents, text
features, similarity edges).  Each property is a lazy DataFrame: nothing runs
until a job asks for a result, and one job that needs several tables shares
their common sub-plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.text import stop_words
from cinerank.operators import catalog as cat
from cinerank.operators import credits as cr
from cinerank.operators import documents as docs
from cinerank.operators import similarity as sim
from cinerank.operators import text as tx
from cinerank.operators.neighbours import nearest
from cinerank.operators.recommend import DEPTH
from cinerank.operators.views import title_index
from cinerank.session import shared_dir
from cinerank.sources.tables import load_tables


class Catalog:
    """Lazy plans over one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, tables=None,
                 stop_word_list: tuple[str, ...] | None = None, materialize: bool = True):
        if tables is None:
            if root is None:
                raise ValueError("give a table folder or a table mapping")
            tables = load_tables(spark, root)
        self.spark = spark
        self.tables = tables
        self.words = stop_words("russian") if stop_word_list is None else tuple(stop_word_list)
        self.materialize = materialize

    def _reused(self, df: DataFrame) -> DataFrame:
        """Materialize a table that later plans read several times.

        The rows are written once to the shared checkpoint folder (a reliable
        checkpoint, so a lost executor re-reads them instead of recomputing the
        whole chain) and every later plan starts from them.
        """
        if not self.materialize:
            return df
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def use(self, **tables: DataFrame) -> None:
        """Take derived tables, named as the properties below, from elsewhere instead of computing them."""
        self.__dict__.update(tables)

    # Catalog cleaning and normalization.
    @cached_property
    def clean(self) -> DataFrame:
        return self._reused(cat.clean_catalog(self["movie_details"]))

    @cached_property
    def movies(self) -> DataFrame:
        return cat.normalize_movies(self.clean)

    @cached_property
    def movie_ids(self) -> DataFrame:
        """Ids of the catalog's movies; a job that needs nothing else of them writes only the ids."""
        if "clean" in self.__dict__:
            return cat.catalog_ids(self.clean)
        return self._reused(cat.catalog_ids(cat.clean_catalog(self["movie_details"])))

    @cached_property
    def genres(self) -> tuple[DataFrame, DataFrame]:
        return cat.normalize_genres(self.clean)

    @cached_property
    def companies(self) -> tuple[DataFrame, DataFrame]:
        return cat.normalize_companies(self.clean)

    @cached_property
    def keywords(self) -> tuple[DataFrame, DataFrame]:
        kept = self._reused(cat.keep_keyword_payloads(self["movie_keywords"], self.movie_ids))
        return cat.keywords_from_payloads(kept)

    @cached_property
    def credit_elements(self) -> DataFrame:
        """Every kept credit element with its person fields, written once.

        Cast, crew, the person table, leading actors and directors all start
        from these rows, so the payload choice runs once per job.
        """
        kept = cr.keep_credit_payloads(self["movie_credits"], self.movie_ids)
        return self._reused(cr.credit_rows(kept))

    @cached_property
    def credits(self) -> tuple[DataFrame, DataFrame]:
        rows = self.credit_elements
        return (rows.select("movie_id", "credit", "position", "person_id", "role"), cr.person_table(rows))

    @property
    def credit_rows(self) -> DataFrame:
        return self.credits[0]

    @property
    def person(self) -> DataFrame:
        return self.credits[1]

    @cached_property
    def top_cast(self) -> DataFrame:
        return cr.top_cast_per_movie(self.credit_rows, self.person)

    @cached_property
    def directors(self) -> DataFrame:
        return cr.movie_directors(self.credit_rows, self.person)

    # Documents.
    @cached_property
    def content_documents(self) -> DataFrame:
        return docs.content_documents(self.movies, self.top_cast, self.directors)

    @cached_property
    def search_documents(self) -> DataFrame:
        return docs.search_documents(self.content_documents, self.keywords[1])

    @cached_property
    def search_documents_named(self) -> DataFrame:
        return docs.search_documents(self.content_documents, self.keywords[1], self.keywords[0],
                                     keyword_field="name")

    @cached_property
    def title_index(self) -> DataFrame:
        """The catalog's titles in blocks for literal searches, written once."""
        return title_index(self.movies)

    # Text features: content model (unigrams), search model (bigrams).
    def _spread(self, docs_df: DataFrame) -> DataFrame:
        """Spread documents over the cluster before the per-row text work.

        Documents come out of joins whose partition count adaptive execution
        sizes by bytes; tokenizing is costly per byte, so the documents are
        hash-partitioned by movie over at least every core.
        """
        sc = self.spark.sparkContext
        n = max(sc.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return docs_df.repartition(n, "movie_id")

    @cached_property
    def content_terms(self) -> DataFrame:
        return tx.term_arrays(self._spread(self.content_documents), 1, self.words)

    @cached_property
    def content_tf(self) -> DataFrame:
        # Term counts feed both the idf table and the vectors: written once.
        return self._reused(tx.term_counts(self.content_terms))

    @cached_property
    def content_idf(self) -> DataFrame:
        return tx.idf_weights(self.content_tf, tx.document_count(self.content_documents))

    @cached_property
    def content_vectors(self) -> DataFrame:
        return self._reused(tx.unit_weights(self.content_tf, self.content_idf))

    @cached_property
    def hashed_content_tf(self) -> DataFrame:
        return self._reused(tx.hashed_bucket_counts(self.content_terms))

    @cached_property
    def hashed_content_idf(self) -> DataFrame:
        return tx.idf_weights(self.hashed_content_tf, tx.document_count(self.content_documents),
                              "bucket")

    @cached_property
    def hashed_content_vectors(self) -> DataFrame:
        return self._reused(tx.unit_weights(self.hashed_content_tf, self.hashed_content_idf, "bucket"))

    @cached_property
    def search_terms(self) -> DataFrame:
        return tx.term_arrays(self._spread(self.search_documents), 2, self.words)

    @cached_property
    def search_tf(self) -> DataFrame:
        # Term counts feed both the idf table and the vectors: written once.
        return self._reused(tx.term_counts(self.search_terms))

    @cached_property
    def search_idf(self) -> DataFrame:
        return tx.idf_weights(self.search_tf, tx.document_count(self.search_documents))

    @cached_property
    def search_vectors(self) -> DataFrame:
        return self._reused(tx.unit_weights(self.search_tf, self.search_idf))

    @cached_property
    def hashed_search_tf(self) -> DataFrame:
        return self._reused(tx.hashed_bucket_counts(self.search_terms))

    @cached_property
    def hashed_search_idf(self) -> DataFrame:
        return tx.idf_weights(self.hashed_search_tf, tx.document_count(self.search_documents), "bucket")

    @cached_property
    def hashed_search_vectors(self) -> DataFrame:
        return self._reused(tx.unit_weights(self.hashed_search_tf, self.hashed_search_idf, "bucket"))

    # Similarity.
    @cached_property
    def edges(self) -> DataFrame:
        return self._all_pairs("exact")

    @cached_property
    def hashed_edges(self) -> DataFrame:
        return self._all_pairs("hashed")

    def _all_pairs(self, space: str) -> DataFrame:
        # Each pair is scored once for both directions, so that they have the same value.
        half = self.nearest(None, space=space).filter("movie_id < other_id")
        ways = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("other_id"), "cos_sim")
                for a, b in (("movie_id", "other_id"), ("other_id", "movie_id"))]
        return half.select(F.inline(F.array(*ways)))

    def vectors_for(self, space: str) -> tuple[DataFrame, str]:
        """Content postings and their term column for 'exact' or 'hashed'."""
        if space == "exact":
            return self.content_vectors, "term"
        if space == "hashed":
            return self.hashed_content_vectors, "bucket"
        raise ValueError(f"space must be 'exact' or 'hashed', not {space!r}")

    def edges_from(self, sources: DataFrame, space: str = "exact",
                   source_col: str = "movie_id") -> DataFrame:
        """(movie_id, other_id, cos_sim) from every source movie to the others.

        Only the sources' pairs are formed, by the same plan whatever their number.
        """
        vectors, term = self.vectors_for(space)
        ids = sources.select(F.col(source_col).alias("movie_id")).distinct()
        return sim.cosine_from(self._reused(self.catalog_movie(ids)), vectors, "movie_id", term)

    def nearest(self, k: int | None, sources: DataFrame | None = None, space: str = "exact",
                above: float = 0.0, among: DataFrame | None = None) -> DataFrame:
        """The ``k`` nearest movies (of those ``among``) of every catalog movie, or of the ``sources`` (movie_id)."""
        vectors, term = self.vectors_for(space)
        return nearest(vectors, k, sources, term, above, among=among)

    @cached_property
    def neighbour_lists(self) -> DataFrame:
        """The nearest movies of every movie, written once for jobs that look lists up again and again."""
        return self._reused(self.nearest(DEPTH))

    def stored_nearest(self, sources: DataFrame, k: int | None) -> DataFrame:
        """As :meth:`nearest`, from the written lists; only longer ones are scored anew."""
        if k is None or k > DEPTH:
            return self.nearest(k, sources)
        ids = sources.select("movie_id").distinct()
        return self.neighbour_lists.filter(F.col("rank") <= k).join(ids, "movie_id", "left_semi")

    def catalog_movie(self, df: DataFrame, col: str = "movie_id") -> DataFrame:
        """Rows of ``df`` whose ``col`` is a catalog movie."""
        return df.join(self.movie_ids.withColumnRenamed("movie_id", col), col, "left_semi")


def normalized_catalog(spark: SparkSession, tables: dict[str, DataFrame],
                       stop_word_list: tuple[str, ...] | None = None) -> Catalog:
    """A catalog that starts from the ten normalized tables (and lists, if given), not from payloads."""
    c = Catalog(spark, tables=tables, stop_word_list=stop_word_list)
    rows = [tables[kind].select("movie_id", F.lit(kind).alias("credit"), "position", "person_id", F.col(role).alias("role"))
            for kind, role in (("cast", "character"), ("crew", "job"))]
    c.use(movies=tables["movie"], movie_ids=tables["movie"].select(F.col("id").alias("movie_id")),
          credits=(rows[0].unionByName(rows[1]), tables["person"]), keywords=(tables["keyword"], tables["keyword_movie"]))
    return c
