"""Data-quality jobs over the incoming and the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import credits as cr
from cinerank.operators import quality as q
from cinerank.plans.context import Catalog
from cinerank.schemas import LIST_NAMES
from cinerank.session import new_run_dir


def _values(c: Catalog) -> DataFrame:
    dims = {"keyword": c.keywords[0], "genre": c.genres[0], "company": c.companies[0]}
    return q.check_values(c.movies, c.person, cr.cast_table(c.credit_rows), cr.crew_table(c.credit_rows),
                          dims, {n: c[n] for n in LIST_NAMES})


def _unique(c: Catalog) -> DataFrame:
    return q.check_unique(c.tables)


def _references(c: Catalog) -> DataFrame:
    return q.check_references({n: c[n] for n in LIST_NAMES}, c["viewers"], c.movie_ids)


def check_values(spark: SparkSession, root: str) -> DataFrame:
    return _values(Catalog(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return _unique(Catalog(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return _references(Catalog(spark, root))


def data_quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All value, key and reference findings in one table, written and read back."""
    c = Catalog(spark, root)
    report = q.quality_report(_values(c), _unique(c), _references(c))
    out_dir = out_dir or new_run_dir(spark, "quality-report")
    report.write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
