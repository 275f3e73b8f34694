"""Where tables live: the shared folder and a replace-mode table store.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir`` (or a folder the caller passes).  The setting is read
from the session; a local session without it (a test, a laptop) gets a fresh local
folder, and a cluster session without it is an error, since its executors would
write to folders of their own.
"""

from __future__ import annotations

import re
import tempfile
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.sources.commits import Commits

#: Codec of stored Parquet tables: ids are random hexadecimal digits, which Spark's default, snappy, stores unpacked.
CODEC = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="receiptlens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


@dataclass
class TableStore:
    """Named tables in one folder, each replaced whole on every write.

    ``format`` is any Spark file format (parquet by default).  A write in
    replace mode leaves exactly the written rows, even when there are none.
    Rows go to new folders, and a commit then puts them in force: a write that stops
    half-way leaves the earlier tables, and a table may be replaced by what is read
    from it.  A store has one writer at a time.
    """

    root: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def replace(self, df: DataFrame, name: str) -> None:
        self.replace_all({name: df})

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables; readers see all of the new ones or none."""
        commits = Commits(self.root)
        folder = commits.folder()
        options = ({"compression": CODEC} if self.format == "parquet" else {}) | self.options
        for name, df in tables.items():
            df.write.format(self.format).options(**options).save(f"{folder}/{name}")
        spark = next(iter(tables.values())).sparkSession
        number, state = commits.last(spark)
        commits.add(spark, number + 1, state | {name: f"{folder}/{name}" for name in tables})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        _, state = Commits(self.root).last(spark)
        if name not in state:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return spark.read.format(self.format).options(**self.options).load(state[name])

    def exists(self, spark: SparkSession, name: str) -> bool:
        return name in Commits(self.root).last(spark)[1]


@dataclass
class JdbcStore:
    """Named tables in a database reached over JDBC, replaced on every write.

    ``truncate`` keeps an existing table definition and only replaces rows;
    ``column_types`` gives the declared types used when a table is created.
    """

    url: str
    properties: dict = field(default_factory=dict)
    column_types: dict = field(default_factory=dict)

    def replace(self, df: DataFrame, name: str) -> None:
        writer = df.write.format("jdbc").option("url", self.url).option("dbtable", name)
        writer = writer.options(**self.properties).option("truncate", "true")
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.mode("overwrite").save()

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables, one after the other: JDBC writes share no transaction."""
        for name, df in tables.items():
            self.replace(df, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", name)
            .option("pushDownPredicate", "false")
            .options(**self.properties)
            .load()
        )


def write_typed_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    declared: dict[str, str],
) -> DataFrame:
    """Replace the rows of a catalog table with declared column types.

    When ``table`` is absent it is created at ``location`` with the
    ``declared`` types (e.g. ``varchar(64)``, which Spark enforces on write);
    when present, its definition is kept and only its rows are replaced.
    Returns the table as read back.
    """
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{c}` {t}" for c, t in declared.items())
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{location}'")
    target = spark.table(table)
    df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(
        table, overwrite=True
    )
    spark.catalog.refreshTable(table)
    return spark.table(table)
