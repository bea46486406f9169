"""Writing report tables as datasets dashboards read without recomputing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.sources.storage import commit_version, committed_versions, next_version, subfolders

FORMATS = ("parquet", "json", "csv", "orc")

# Line breaks, quotes and outer blanks of comments survive with these.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds no arrays or structs: those columns are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        simple = field.dataType.typeName() not in ("array", "struct", "map")
        cols.append(F.col(field.name) if simple else F.to_json(field.name).alias(field.name))
    return df.select(*cols)


def write_report(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the tables as one set, ``folder/v=<number>/<name>``, and return their paths.

    The set is complete once all tables are written; until then
    ``newest_report`` keeps finding the one before, never a mix of both.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; choose one of {FORMATS}")
    spark = next(iter(tables.values())).sparkSession
    version = next_version(spark, folder)
    paths = {name: f"{version}/{name}" for name in tables}
    for name, df in tables.items():
        writer = (_csv_ready(df) if fmt == "csv" else df).write.format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(paths[name])
    commit_version(spark, version)
    return paths


def newest_report(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the tables of the newest complete set in ``folder``, by name; none before the first."""
    versions = committed_versions(spark, folder)
    if not versions:
        return {}
    newest = f"{folder.rstrip('/')}/v={versions[-1]:08d}"
    return {name: f"{newest}/{name}" for name in subfolders(spark, newest)}


def _from_csv(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as the types they were written from."""
    return df.select(*[
        (F.from_json(f.name, f.dataType) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_report(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet",
                schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Read written report tables back.

    CSV holds no types: its columns are text, unless ``schemas`` names those
    of the written tables.  Types are never guessed, so an id like 007 stays.
    An empty text cannot be told from null in CSV and is read as null.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    tables = {name: reader.load(path) for name, path in paths.items()}
    if fmt == "csv" and schemas:
        tables = {name: _from_csv(df, schemas[name]) if name in schemas else df for name, df in tables.items()}
    return tables


def manifest(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per written table: name, path, format and the row count read back."""
    parts = [df.agg(F.count("*").alias("rows")).select(
                 F.lit(name).alias("table_name"), F.lit(paths[name]).alias("path"),
                 F.lit(fmt).alias("format"), "rows")
             for name, df in read_report(spark, paths, fmt).items()]
    return reduce(DataFrame.unionByName, parts)
