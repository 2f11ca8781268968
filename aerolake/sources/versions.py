"""Partitioned tables whose partitions are replaced as a whole or not at all.

A write puts its files in a new folder, `version=<id>/<partition>`. Only then does a manifest switch the table
over: a small JSON file with the version in force of each partition. Readers follow the newest manifest, so a write
that stops at any point leaves every partition as it was, and no write touches files that a reader may be using.

Manifests are numbered and moved into place whole. A writer whose number is taken in the meantime adds its partitions
to the newer manifest. A store that can't refuse to rename onto an existing file needs one writer a table at a time.

A table of plain partition folders, such as a stream writes, is read as it is; the first replacement takes it over.
Versions no longer in force stay on disk for the table's owner to delete; `superseded` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake.sources import fs


def _partitions(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Partition folders, such as `feed=weather/ds=2026-06-01`, so many levels below a folder."""
    names = [n for n in fs.list_dirs(spark, folder) if "=" in n and not n.startswith("version=")]
    if depth == 1:
        return names
    return [f"{name}/{rest}" for name in names for rest in _partitions(spark, f"{folder}/{name}", depth - 1)]


def _newest(spark: SparkSession, table: str) -> tuple[int, dict[str, str] | None]:
    """The number and content of the manifest in force; 0 and None for a table without one."""
    manifests = [n for n in fs.list_files(spark, f"{table}/_manifests") if n.endswith(".json")]
    if not manifests:
        return 0, None
    newest = max(manifests)
    return int(newest.removesuffix(".json")), json.loads(fs.read_text(spark, f"{table}/_manifests/{newest}"))


def _folder(table: str, partition: str, version: str) -> str:
    return f"{table}/version={version}/{partition}" if version else f"{table}/{partition}"


def stage(df: DataFrame, table: str, by: list[str], gathered: bool = False) -> str:
    """Write rows as a new version, which no reader sees before `publish`; partitions with many rows take several tasks.

    Rows are brought together by partition first, unless they are `gathered`: read from a table with the same partitions.
    """
    version = f"v{uuid.uuid4().hex}"
    (df if gathered else df.hint("rebalance", *by)).write.option("compression", "zstd").partitionBy(*by).parquet(f"{table}/version={version}")
    return version


def publish(spark: SparkSession, table: str, version: str, by: list[str], emptied: Iterable[str] = ()) -> None:
    """Switch the table to a staged version of the partitions it has; those `emptied` that it lacks lose their rows."""
    written = dict.fromkeys(_partitions(spark, f"{table}/version={version}", len(by)), version)
    emptied = set(emptied)
    while True:
        number, held = _newest(spark, table)
        if held is None:
            held = dict.fromkeys(_partitions(spark, table, len(by)), "")
        kept = {partition: v for partition, v in held.items() if partition not in emptied}
        if fs.create_once(spark, f"{table}/_manifests/{number + 1:012}.json", json.dumps(kept | written)):
            return


def replace(df: DataFrame, table: str, by: list[str], emptied: Iterable[str] = (), gathered: bool = False) -> None:
    """Replace exactly the partitions that occur in `df`, and leave those `emptied` that don't without rows."""
    publish(df.sparkSession, table, stage(df, table, by, gathered), by, emptied)


def read(spark: SparkSession, table: str, schema: T.StructType, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """The rows in force, with the columns of `schema`, partition columns included.

    `keep` chooses partitions by their folder name, before any of their files is listed. A missing table has no rows.
    """
    _, held = _newest(spark, table)
    if held is None:
        if not fs.exists(spark, table):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(table).select(*schema.names)
    chosen = {partition: version for partition, version in sorted(held.items()) if keep is None or keep(partition)}
    layouts = ([_folder(table, p, v) for p, v in chosen.items() if v], [_folder(table, p, v) for p, v in chosen.items() if not v])
    found = [spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)
             for folders in layouts if folders]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders of versions with no partition in force: replaced ones and those of writes that stopped or still run."""
    _, held = _newest(spark, table)
    used = {f"version={version}" for version in (held or {}).values()}
    return [f"{table}/{name}" for name in fs.list_dirs(spark, table) if name.startswith("version=") and name not in used]
