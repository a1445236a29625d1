"""Loading the decoded chain tables from a folder of Parquet tables.

Each table ``NAME`` lives at ``<root>/NAME.parquet`` (a file or a folder of
files).  Reads use the declared schema, so Spark skips footer inference and
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import ensure_utc
from ledgerlens.sources.schemas import SCHEMAS


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A file's columns differ from the declared schema of its table."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _comparable(dtype: T.DataType) -> T.DataType:
    """Drop nullability so that schemas compare on names and types only."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _comparable(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_comparable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_comparable(dtype.keyType), _comparable(dtype.valueType), True)
    return dtype


def read_checked(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` (a folder, a file or a list of files) and fail unless every file has ``schema``.

    Every file's own footer is compared with the declared names and types, a
    few at a time, before any row is read; the first that differs raises
    :class:`SchemaMismatch`.  The data is then read with the declared schema.
    """
    paths = [path] if isinstance(path, str) else list(path)
    want = {f.name: _comparable(f.dataType) for f in schema.fields}

    def check(file: str) -> None:
        got = {f.name: _comparable(f.dataType) for f in spark.read.parquet(file).schema.fields}
        if want != got:
            missing = sorted(set(want) - set(got))
            extra = sorted(set(got) - set(want))
            changed = sorted(k for k in set(want) & set(got) if want[k] != got[k])
            raise SchemaMismatch(f"{file}: missing={missing} unexpected={extra} retyped={changed}")

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, spark.read.parquet(*paths).inputFiles()))
    return spark.read.schema(schema).parquet(*paths)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter to read the Parquet at ``path`` as a file stream.

    A table stored as a folder is streamed as that folder.  A table stored
    as a single file is streamed from its folder, filtered to its name, so
    that later files of the same name pattern are picked up as they arrive.
    """
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


def read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files at ``path`` as a stream with a fixed schema.

    A batch takes all files that wait.  The jobs compare a batch with the stored
    rows of its days and compute those days anew, so that many batches over
    the same days would do this work again for each.
    """
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def token_transfers(self) -> DataFrame:
        return self.read("token_transfers")

    @cached_property
    def issuance_logs(self) -> DataFrame:
        return self.read("issuance_logs")

    @cached_property
    def router_logs(self) -> DataFrame:
        return self.read("router_logs")

    @cached_property
    def chain_txs(self) -> DataFrame:
        return self.read("chain_txs")

    @cached_property
    def pool_logs(self) -> DataFrame:
        return self.read("pool_logs")

    @cached_property
    def minute_prices(self) -> DataFrame:
        return self.read("minute_prices")

    @cached_property
    def dex_trades(self) -> DataFrame:
        return self.read("dex_trades")

    @cached_property
    def balances_daily(self) -> DataFrame:
        return self.read("balances_daily")

    @cached_property
    def set_positions(self) -> DataFrame:
        return self.read("set_positions")

    @cached_property
    def protocol_logs(self) -> DataFrame:
        return self.read("protocol_logs")

    @cached_property
    def pools(self) -> DataFrame:
        return self.read("pools")

    @cached_property
    def wallet_owners(self) -> DataFrame:
        return self.read("wallet_owners")

    @cached_property
    def address_labels(self) -> DataFrame:
        return self.read("address_labels")
