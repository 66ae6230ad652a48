"""Data-quality checks: value rules, repeated keys and dangling references.

Value rules are evaluated as one array of findings per row (``when`` per
rule, ``array_compact``, ``explode``), so each table is scanned once however
many rules it has.  Key checks are grouped counts; reference checks are
anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.enums import REVIEW_TYPES
from cinerank.schemas import LIST_NAMES

MAX_TEXT = 64


def _finding(failed: Column, column: str, rule: str, severity: str) -> Column:
    return F.when(failed, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule"),
                                   F.lit(severity).alias("severity")))


def _row_key(*cols: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _findings(df: DataFrame, table: str, key: list[str], rules: list[Column]) -> DataFrame:
    arr = F.array_compact(F.array(*rules))
    return (df.select(F.lit(table).alias("table"), _row_key(*key).alias("row_key"),
                      F.explode(arr).alias("f"))
            .select("table", "row_key", F.col("f.column").alias("column"),
                    F.col("f.rule").alias("rule"), F.col("f.severity").alias("severity")))


def _too_long(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) > MAX_TEXT, F.lit(False))


def check_values(movie: DataFrame, person: DataFrame, cast: DataFrame, crew: DataFrame,
                 dimensions: dict[str, DataFrame], lists: dict[str, DataFrame]) -> DataFrame:
    """(table, row_key, column, rule, severity) for every broken value rule."""
    movie_rules = [_finding(F.col(c).isNull(), c, "not_null", "error")
                   for c in ("title", "release_date", "runtime", "popularity", "vote_average",
                             "vote_count")]
    movie_rules += [_finding(F.coalesce(F.col(c) < 0, F.lit(False)), c, "negative", "error")
                    for c in ("runtime", "popularity", "vote_average", "vote_count")]
    parts = [_findings(movie, "movie", ["id"], movie_rules)]
    person_rules = [_finding(F.col("name").isNull(), "name", "not_null", "error"),
                    _finding(F.col("popularity").isNull(), "popularity", "not_null", "error"),
                    _finding(F.coalesce(F.col("popularity") < 0, F.lit(False)), "popularity",
                             "negative", "error"),
                    _finding(_too_long("name"), "name", "too_long", "warning"),
                    _finding(_too_long("known_for_department"), "known_for_department",
                             "too_long", "warning")]
    parts.append(_findings(person, "person", ["id"], person_rules))
    parts.append(_findings(cast, "cast", ["movie_id", "position"],
                           [_finding(_too_long("character"), "character", "too_long", "warning")]))
    parts.append(_findings(crew, "crew", ["movie_id", "position"],
                           [_finding(_too_long("job"), "job", "too_long", "warning")]))
    for name, dim in dimensions.items():
        parts.append(_findings(dim, name, ["id"], [_finding(_too_long("name"), "name", "too_long",
                                                            "warning")]))
    parts.append(_findings(lists["ratings"], "ratings", ["user_id", "movie_id"], [
        _finding(~F.coalesce(F.col("rating").between(1, 10), F.lit(False)), "rating", "enum", "error")]))
    parts.append(_findings(lists["reviews"], "reviews", ["user_id", "movie_id"], [
        _finding(~F.coalesce(F.col("type_review").isin(*REVIEW_TYPES), F.lit(False)),
                 "type_review", "enum", "error")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """(table, row_key, copies) for key values held by two or more rows."""
    rows = df.select(*key)
    for k in key:
        rows = rows.filter(F.col(k).isNotNull())
    return (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table"), _row_key(*key).alias("row_key"), "copies"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary and unique keys of the incoming tables."""
    keys = {"movie_details": ["id"], "movie_keywords": ["id"], "movie_credits": ["id"],
            "viewers": ["id"]}
    keys.update({n: ["user_id", "movie_id"] for n in LIST_NAMES})
    parts = [repeated_keys(tables[t], t, k) for t, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(lists: dict[str, DataFrame], viewers: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """(table, user_id, movie_id, missing) for list rows with an unknown user or movie."""
    users = viewers.select(F.col("id").alias("user_id")).distinct()
    movies = movie_ids.select("movie_id").distinct()
    parts = []
    for name in LIST_NAMES:
        rows = lists[name].select("user_id", "movie_id")
        parts.append(rows.join(users, "user_id", "left_anti")
                     .select(F.lit(name).alias("table"), "user_id", "movie_id", F.lit("user").alias("missing")))
        parts.append(rows.join(movies, "movie_id", "left_anti")
                     .select(F.lit(name).alias("table"), "user_id", "movie_id", F.lit("movie").alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(values: DataFrame, unique: DataFrame, references: DataFrame) -> DataFrame:
    """All findings in one table: (check, table, row_key, column, rule, severity)."""
    v = values.select(F.lit("values").alias("check"), "table", "row_key", "column", "rule", "severity")
    u = unique.select(F.lit("unique").alias("check"), "table", "row_key",
                      F.lit(None).cast("string").alias("column"), F.lit("repeated").alias("rule"),
                      F.lit("error").alias("severity"))
    r = references.select(F.lit("references").alias("check"), "table",
                          _row_key("user_id", "movie_id").alias("row_key"),
                          F.when(F.col("missing") == "user", "user_id").otherwise("movie_id").alias("column"),
                          F.concat(F.lit("missing_"), F.col("missing")).alias("rule"),
                          F.lit("error").alias("severity"))
    return v.unionByName(u).unionByName(r)


def blocked_deletes(parent_ids: DataFrame, children: dict[str, tuple[DataFrame, str]],
                    id_col: str = "id") -> DataFrame:
    """(id, table, children) for requested parent deletes that child rows block.

    ``children`` maps a child table's name to (table, referencing column); a
    delete is blocked while any child row still references the parent.
    """
    ids = parent_ids.select(F.col(id_col).alias("id")).distinct()
    parts = []
    for name, (table, column) in children.items():
        refs = table.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("children"))
        parts.append(ids.join(refs, "id", "inner").select("id", F.lit(name).alias("table"), "children"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
