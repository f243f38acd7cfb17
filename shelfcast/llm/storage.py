"""Intermediate tables and binary files in the session's shared folder.

Tasks write binary files under names of their own and return those names, so
a task that is run again after a lost executor leaves an unlisted file
behind, never a torn or doubled one: readers follow the stored list only.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _open_at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri) if ":/" in uri else f"file://{uri}")


def new_file(folder: str, suffix: str, name: str | None = None):
    """(uri, output stream) of a file that no other task attempt writes; a given `name` must be as unique."""
    uri = f"{folder}/{name or uuid.uuid4().hex}{suffix}"
    system, path = _open_at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable input of the whole file; nothing is read yet."""
    system, path = _open_at(uri)
    return system.open_input_file(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a list of files out so that about one task reads each."""
    return files.repartition(max(1, files.count()))


def whole_groups(batches, key: str):
    """Whole groups of rows with equal, adjacent values of `key`, several at a time."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = rows[key].to_numpy()
        last = int(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[-1])
        held = rows.slice(last)
        if last:
            yield rows.slice(0, last)
    if held is not None:
        yield held
