"""Reading exported tables from a folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope import schemas
from grantscope.session import ensure_utc


FORMATS = ("parquet", "json")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Read one exported table (``{root}/{name}.parquet`` or ``.json``) with its declared schema.

    JSON exports hold one record per line, or with ``multi_line`` one indented document per
    file; times are ISO-8601 text. Malformed JSON fails the read instead of producing nulls.
    """
    ensure_utc(spark)
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "json":
        return (
            reader.option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST")
            .json(table_path(root, name, fmt))
        )
    return reader.parquet(table_path(root, name, fmt))


class Tables:
    """Lazy access to the exported tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", multi_line: bool = False):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.multi_line = multi_line

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.fmt, self.multi_line)
