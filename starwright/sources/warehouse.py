"""A versioned table store on shared storage, with atomic publication through an append-only catalog.

Layout under the warehouse root::

    <root>/<layer>/<table>/<columns>/v=<version>/   one folder per written version (Parquet), by its columns
    <root>/_catalog/                                publication records (Parquet, append only)
    <root>/<layer>/<table>/_appended/               append-only tables (audit, key maps, streams)

A table version is written completely into a new folder first. It becomes visible only when a publication
record naming it is appended to the catalog. Spark's file committer moves a job's files into place only when
the job commits, so readers of the catalog see either every record of a publication or none of them: several
tables published in one call switch over together. A failed write leaves the previously published versions
readable. Old versions are kept, so a reader that resolved a path keeps a consistent snapshot.

Each table also has a view. Views never change when a table is published: they look up the current version in the
catalog themselves, and a query over several views looks once for all of them. So every query sees one state of the
whole warehouse, also while tables are being published.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.schemas import schema_of

from starwright.session import warehouse_root

CATALOG_SCHEMA = schema_of(("layer", "string"), ("table_name", "string"), ("path", "string"), ("version", "string"), ("run_id", "string"), ("row_count", "bigint"), ("published_at", "timestamp_ntz"))


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_id() -> str:
    return uuid.uuid4().hex


class Warehouse:
    """Versioned tables of the bronze, silver and gold layers under one root folder.

    Their views are in one database per layer, whose name starts with ``view_prefix``; warehouses in one catalog
    need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, view_prefix: str = ""):
        self.spark = spark
        self.view_prefix = view_prefix
        self.root = warehouse_root(spark, root)
        self._current: dict[tuple[str, str], str] | None = None
        self._written: dict[str, tuple[str, str]] = {}

    # -- paths -------------------------------------------------------------------------------------------
    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def versions_path(self, layer: str, name: str, schema: StructType) -> str:
        """Folder of all versions of a table with the same columns, so that one scan can choose among them."""
        columns = hashlib.sha1(schema.simpleString().encode()).hexdigest()[:8]
        return f"{self.root}/{layer}/{name}/{columns}"

    def appended_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/_appended"

    # -- writing -----------------------------------------------------------------------------------------
    def stage(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None
    ) -> tuple[str, str, int]:
        """Write ``df`` as a new, not yet visible version; return (path, version, rows written).

        The row count is observed during the write itself, so the data is not scanned twice.
        """
        version = new_version()
        path = f"{self.versions_path(layer, name, df.schema)}/v={version}"
        obs = Observation(f"rows_{layer}_{name}_{version}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written[path] = layer, name
        writer.parquet(path)
        return path, version, int(obs.get["rows"])

    def publish(self, staged: list[tuple[str, str, str, str, int]], run_id: str | None = None) -> None:
        """Make staged versions current together: one catalog append for all ``(layer, name, path, version,
        rows)`` entries. Tables published for the first time get their views before, which are empty until then."""
        run_id = run_id or new_run_id()
        for layer, name, path, _version, _rows in staged:
            self._create_view(layer, name, path)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        records = [(layer, name, path, version, run_id, int(rows), now) for layer, name, path, version, rows in staged]
        self.spark.createDataFrame(records, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.catalog_path
        )
        self._current = None

    def full_refresh(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> int:
        """Replace a table's contents: write a new version, then publish it. Returns rows written."""
        path, version, rows = self.stage(df, layer, name)
        self.publish([(layer, name, path, version, rows)], run_id)
        return rows

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows to an append-only table (never truncated)."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.appended_path(layer, name))

    def remove_replaced(self) -> None:
        """Remove the versions that this object has written and that are not current any more. Their readers fail."""
        current = self.current_paths()
        for path, table in list(self._written.items()):
            if current.get(table) != path:
                hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
                del self._written[path]

    # -- reading -----------------------------------------------------------------------------------------
    def path_exists(self, path: str) -> bool:
        """Whether a folder exists on the warehouse's file system (HDFS, object store or local)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def _catalog(self) -> DataFrame | None:
        if not self.path_exists(self.catalog_path):
            return None
        return self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)

    def current_paths(self) -> dict[tuple[str, str], str]:
        """Latest published version folder of every table, read from the catalog in one aggregation.

        The catalog holds one small record per publication, so this is metadata the size of the table
        list; it is kept until this warehouse object publishes again.
        """
        if self._current is None:
            catalog = self._catalog()
            if catalog is None:
                return {}
            latest = catalog.groupBy("layer", "table_name").agg(F.max(F.struct("published_at", "version", "path")).alias("_last"))
            self._current = {
                (r["layer"], r["table_name"]): r["path"] for r in latest.select("layer", "table_name", "_last.path").collect()
            }
        return self._current

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the latest published version of a table, or None if it was never published."""
        return self.current_paths().get((layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise LookupError(f"table {layer}.{name} has not been published")
        return self.spark.read.parquet(path)

    def read_appended(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame | None:
        """An append-only table, or None if nothing was appended yet."""
        path = self.appended_path(layer, name)
        if not self.path_exists(path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    # -- views -------------------------------------------------------------------------------------------
    def _create_view(self, layer: str, name: str, path: str) -> None:
        """Create the view ``<layer>.<name>`` (one database per layer), unless it already reads the folder that
        ``path`` is in; only a table whose columns have changed needs a new one.

        The catalog is listed before the table's files, so every version it names is complete in that list.
        The version is a partition column, so only the current version's files are read.
        """
        database, versions = f"`{self.view_prefix}{layer}`", path.rsplit("/", 1)[0].replace("`", "``")
        view, catalog = f"{database}.`{name}`", self.catalog_path.replace("`", "``")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if not self.path_exists(self.catalog_path):
            self.spark.createDataFrame([], CATALOG_SCHEMA).write.mode("append").parquet(self.catalog_path)
        if self.spark.catalog.tableExists(view):
            text = self.spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
            if f"`{versions}`" in text:
                return
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS
            WITH latest AS (
                SELECT concat_ws('.', layer, table_name) AS name, max_by(version, struct(published_at, version)) AS version
                FROM parquet.`{catalog}` GROUP BY layer, table_name
            ), published AS (
                SELECT map_from_entries(collect_list(struct(name, version))) AS versions FROM latest
            )
            SELECT * EXCEPT (v) FROM parquet.`{versions}`
            WHERE v = (SELECT versions FROM published)['{layer}.{name}']
        """)


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse fed by one source folder: ``root`` if given, else a folder under the checkpoint
    directory named after the source folder, so that warehouses of different sources, and their views, never mix."""
    if root:
        return Warehouse(spark, root)
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{warehouse_root(spark)}/{digest}", view_prefix=f"w{digest}_")


def publish_view(spark: SparkSession, layer: str, name: str, df: DataFrame) -> str:
    """Publish a lazy DataFrame as the session view ``<layer>_<name>``, computed on every read (as gold views
    on silver are when nothing is stored); consumers and other views scan it with ``spark.table``. Returns
    the view name. Use :meth:`Warehouse.full_refresh` to store the result instead."""
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view
