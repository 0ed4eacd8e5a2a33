"""Typed readers for the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.schemas import BRONZE, EXTRACT_LINES
from starwright.session import limit_tasks
from starwright.sources.warehouse import Warehouse


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types (no-op when equal)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.parquet`` held to its declared schema."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if name in BRONZE:
        return conform_types(df, BRONZE[name])
    if name == "extract_lines":
        return conform_types(df, EXTRACT_LINES)
    return df


class Bronze:
    """Lazy access to the six bronze tables and the delivered CSV lines of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        limit_tasks(spark)
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self["erp_px_cat_g1v2"]

    @property
    def extract_lines(self) -> DataFrame:
        return self["extract_lines"]


class StoredBronze(Bronze):
    """The bronze tables that a warehouse has published."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        return conform_types(self.warehouse.read("bronze", name), BRONZE[name])
