"""Writers for the published outputs.

Marts are stored as one Parquet partition per snapshot week; a rerun of a
week replaces only that week (dynamic partition overwrite).  Published
documents are JSON lines with explicit nulls, each with its schema file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_snapshot(df: DataFrame, path: str, cluster_by: list[str]) -> None:
    """Write one week's mart partition, clustered by its keys.

    Range partitioning on (week, keys) splits a large week over many tasks
    and files, each holding a sorted key range.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            df.repartitionByRange("snapshot_week", *cluster_by)
            .sortWithinPartitions("snapshot_week", *cluster_by)
            .write.mode("overwrite")
            .partitionBy("snapshot_week")
            .parquet(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored weeks of a mart, with its declared schema (a week may have no rows)."""
    week_last = T.StructType([f for f in schema.fields if f.name != "snapshot_week"]
                             + [T.StructField("snapshot_week", T.DateType())])
    return spark.read.schema(week_last).parquet(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document (such as a schema) as a single-file folder."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def without_nan(value: Column, kind: T.DataType) -> Column:
    """``value`` of type ``kind`` with NULL for every NaN, at any depth of structs, arrays and map values."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value), value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: without_nan(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: without_nan(x, kind.valueType))
    if isinstance(kind, T.StructType):
        fields = [without_nan(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def write_json_dataset(df: DataFrame, path: str) -> None:
    """JSON lines with explicit nulls and ISO dates; NaN becomes null at every level."""
    (
        df.select(*[without_nan(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(f"{path}/data")
    )
    write_text_file(df.sparkSession, f"{path}/schema", df.schema.json())


def write_json_bundle(datasets: dict[str, DataFrame], path: str) -> list[tuple[str, str]]:
    """Write each dataset with its schema; returns (name, folder) pairs."""
    out = []
    for name, df in datasets.items():
        folder = f"{path.rstrip('/')}/{name}"
        write_json_dataset(df, folder)
        out.append((name, folder))
    return out


def write_universe(df: DataFrame, path: str, refreshed_at) -> None:
    """Replace the stored list of each ecosystem present in ``df`` as a whole.

    Stored with its source and refresh time; unknown counts are omitted from
    the JSON (null fields are dropped).
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            df.select("ecosystem", "position", "name", "dependent_count", "source",
                      F.lit(refreshed_at).cast("timestamp").alias("refreshed_at"))
            .repartition("ecosystem")
            .sortWithinPartitions("position")
            .write.mode("overwrite")
            .option("ignoreNullFields", "true")
            .partitionBy("ecosystem")
            .json(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
