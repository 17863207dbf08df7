"""Stored tables that change by one write.

A table is a folder of parts that are never changed once written, and a list of
its versions.  A version is a small file that says which folder holds each part.
Writers put new parts beside the old ones and then rename the next version into
place, so a reader sees the old table or the new one, and a writer that dies
leaves the old one whole.  Several writers of one table must take turns.
Folders that no version needs any more stay for readers that began earlier;
``unused_folders`` names them to whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its path object, wherever the table is stored."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    files, folder = _folder(spark, f"{path}/{VERSIONS}")
    if not files.exists(folder):
        return []
    names = (f.getPath().getName() for f in files.listStatus(folder))
    return sorted(int(n) for n in names if n.isdigit())


def read_version(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part in the newest version of the table; empty before the first."""
    numbers = _version_numbers(spark, path)
    if not numbers:
        return {}
    files, file = _folder(spark, f"{path}/{VERSIONS}/{numbers[-1]:012d}")
    stream = files.open(file)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, parts: dict[str, str], number: int | None = None) -> int:
    """Make ``parts`` the table's newest version, in a single rename, and return its number.

    A writer of many versions in a row passes the number it got, plus one, and saves a look at the list.
    """
    if number is None:
        number = max(_version_numbers(spark, path), default=-1) + 1
    files, draft = _folder(spark, f"{path}/{VERSIONS}/draft-{uuid.uuid4().hex}")
    target = _folder(spark, f"{path}/{VERSIONS}/{number:012d}")[1]
    stream = files.create(draft)
    stream.write(json.dumps(parts).encode())
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another writer published version {number} of {path} first")
    return number


def new_folder(path: str) -> str:
    """A folder for new parts of the table that no other writer uses."""
    return f"{path}/parts/{uuid.uuid4().hex}"


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """The newest version's rows, of all parts or of those named; only their folders are listed and read."""
    version = read_version(spark, path)
    folders = [version[p] for p in (version if parts is None else parts) if p in version]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table by ``df``."""
    folder = new_folder(path)
    df.write.parquet(folder)
    publish(df.sparkSession, path, {"all": folder})


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of parts that the newest version doesn't read."""
    files, folder = _folder(spark, f"{path}/parts")
    used = json.dumps(read_version(spark, path))
    names = (f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else ()
    return [f"{path}/parts/{n}" for n in names if n not in used]
