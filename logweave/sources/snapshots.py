"""Tables that are replaced as a whole, so that readers see one version or the next.

A version is a folder of its own. Spark adds a ``_SUCCESS`` file to it after
the last row, and readers take the highest version that has one: that single
file switches them over. A version whose writer stopped halfway is never read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logweave.session import remove_own_dir

#: Folders written by this process, the only ones it may remove again.
_written: set[str] = set()


def write_folder(df: DataFrame, root: str, name: str, number: int) -> str:
    """Writes ``df`` in a new folder of ``root`` with this name and number; a repeated write adds another one."""
    path = os.path.join(root, f"{name}={number}.{uuid.uuid4().hex}")
    df.write.parquet(path)
    _written.add(path)
    return path


def finished_folders(spark: SparkSession, root: str, name: str) -> dict[int, list[str]]:
    """The completely written folders below ``root`` by their number, in a fixed order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{name}=*", "_SUCCESS"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    found: dict[int, list[str]] = {}
    for path in sorted(f.getPath().getParent().toString() for f in files):
        number = re.search(rf"/{name}=(\d+)\.[^/]*$", path)
        found.setdefault(int(number[1]), []).append(path)
    return found


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the version that readers see."""
    versions = finished_folders(spark, root, "version")
    return max((number, paths[0]) for number, paths in versions.items()) if versions else None


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Makes ``df`` the table's content and returns it as readers see it from now on."""
    spark = df.sparkSession
    before = current_version(spark, root)
    return spark.read.schema(df.schema).parquet(write_folder(df, root, "version", before[0] + 1 if before else 0))


def remove_written(spark: SparkSession, paths: Iterable[str]) -> None:
    """Removes those of the folders that this process has written; others are left to their owner."""
    own = {os.path.basename(p): p for p in _written}
    for path in paths:
        mine = own.get(os.path.basename(path))
        if mine:
            remove_own_dir(spark, mine)
            _written.discard(mine)
