"""Hand-maintained seed files and older input layouts.

Seeds are headed CSV files read against a declared schema (no inference);
an empty field is NULL.  ``conform_schema`` brings any landed frame to its
declared columns.  ``load_signals`` tells each file's layout by its header
and accepts the older commit and contributor layout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.sources.tables import SEED_LAYOUTS


#: Seed files quote a value that holds a quote, a comma or a line break, and double the quotes in it.
CSV = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false"}


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A headed CSV with declared types; adds the ingestion time."""
    return spark.read.schema(schema).options(**CSV).csv(path).withColumn("ingested_at", F.current_timestamp())


def conform_schema(df: DataFrame, schema: T.StructType, zero_fill: Iterable[str] = ()) -> DataFrame:
    """Exactly the declared columns, in order: absent ones as typed NULLs, unparseable values as NULL.

    Doubles that are NaN become NULL (NaN compares above every number in
    Spark); the ``zero_fill`` count columns get 0 for NULL.
    """
    zero = set(zero_fill)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name).try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        if f.name in zero:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def upgrade_legacy_columns(commits: DataFrame, contributors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two per-repository summaries of the older layout with the columns of the current one.

    In the older layout the contributor table held last year's share and author count, and the commit table lacked them:
    the commit table takes them over, and the contributor table's own columns become the all-time ones.
    """
    borrowed = contributors.select(
        "repo_url", "top_contributor_share_365d", F.col("contributors_last_365d").alias("unique_contributors_last_365d"))
    return commits.join(borrowed, "repo_url", "left"), contributors.withColumnsRenamed(
        {"top_contributor_share_365d": "top_contributor_share_all_time", "contributors_last_365d": "contributors_all_time"})


def seed_files(spark: SparkSession, folder: str, layouts: dict[tuple[str, str], T.StructType]) -> dict[tuple[str, str], DataFrame]:
    """The headed CSV files under ``folder``, one typed table for each (table, layout) whose columns a file's header names.

    The columns may stand in any order.  Files with other headers are left out.
    """
    known = {",".join(sorted(s.names)): (name, s) for name, s in layouts.items()}
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    headers = lines.withColumn("columns", F.array_join(F.array_sort(F.split("value", ",")), ",")).where(
        F.col("columns").isin(*known)).select("columns", "value", F.col("_metadata.file_path").alias("path")).distinct().collect()
    found: dict[tuple[str, str], DataFrame] = {}
    for columns, header in sorted({(h.columns, h.value) for h in headers}):
        name, schema = known[columns]
        paths = sorted(h.path for h in headers if h.value == header)
        ordered = T.StructType([schema[c] for c in header.split(",")])
        df = spark.read.schema(ordered).options(**CSV).csv(paths).select(*schema.names)
        found[name] = found[name].unionByName(df) if name in found else df
    empty = lambda s: spark.createDataFrame([], s)
    return {name: found.get(name, empty(schema)) for name, schema in layouts.items()}


def load_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-kept commit and contributor summaries of both layouts as one table, one row per repository with a commit summary.

    A repository's two summaries must be of the same layout.  An empty number or date is NULL, an empty or missing
    count 0.
    """
    files = seed_files(spark, folder, SEED_LAYOUTS)
    older = upgrade_legacy_columns(files["commits", "older"], files["contributors", "older"])
    tables = {"current": (files["commits", "current"], files["contributors", "current"]), "older": older}
    both = [c.join(k, "repo_url", "left").select(
        F.col("repo_url"), F.lit(layout).alias("layout"), "last_commit_date", "commits_last_365d", "top_contributor_share_365d",
        "unique_contributors_last_365d", "top_contributor_share_all_time", "contributors_all_time") for layout, (c, k) in tables.items()]
    table = both[0].unionByName(both[1])
    return conform_schema(table, table.schema, ["commits_last_365d", "unique_contributors_last_365d", "contributors_all_time"])
