"""Write one file per row from the executors, for formats that have no Spark writer."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from stationlake.sources import folders

# Writes to these stores are already atomic. They have no directories, and a rename would copy the object.
_OBJECT_STORES = ("s3", "gcs")


def save_atomically(
    file_system: fs.FileSystem, content_by_path: Mapping[str, bytes]
) -> None:
    """Write each file atomically, so that a failed or duplicate task attempt leaves no partial output."""
    needs_temp_file = file_system.type_name not in _OBJECT_STORES
    if needs_temp_file:
        for folder in set(map(posixpath.dirname, content_by_path)):
            file_system.create_dir(folder)
    for path, data in content_by_path.items():
        write_path = (
            f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
            if needs_temp_file
            else path
        )
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(data)
        if needs_temp_file:
            file_system.move(write_path, path)


def _save_batches(
    batches: Iterator[pa.RecordBatch], uri: str, name: str, content: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        paths = [f"{root}/{relative_path}" for relative_path in batch[name].to_pylist()]
        save_atomically(file_system, dict(zip(paths, batch[content].to_pylist())))
        yield batch.drop_columns(content)


def save_files_lazily(df: DataFrame, folder: str, name: str, content: str) -> DataFrame:
    """Return ``df`` without its ``content`` column, which is written to ``folder/<name column>`` on evaluation."""
    # Arrow supports the s3:// scheme but not Hadoop's s3a://.
    uri = quote(
        folders.qualify_path(df.sparkSession, folder).replace("s3a://", "s3://", 1),
        safe="/:@",
    )
    return df.mapInArrow(
        partial(_save_batches, uri=uri, name=name, content=content),
        df.drop(content).schema,
    )
