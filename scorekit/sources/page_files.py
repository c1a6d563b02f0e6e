"""Page bodies kept as plain files, one per response."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: Bytes of bodies that are passed on at once.
BATCH_BYTES = 16 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, given as a path or an address, and the path on it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def read_bodies(listing: DataFrame, folder: str, name_column: str, max_bytes: int) -> DataFrame:
    """Add ``body``: the first ``max_bytes`` bytes of the file that ``name_column`` names in ``folder``.

    Only the files of the rows given are opened, and nothing beyond the limit is read, however
    large a file is. A missing file fails the job.
    """
    schema = StructType([*listing.schema.fields, StructField("body", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            start, size, bodies = 0, 0, []
            for name in batch.column(name_column).to_pylist():
                with files.open_input_stream(f"{root}/{name}", compression=None) as file:
                    bodies.append(file.read(max_bytes))
                size += len(bodies[-1])
                if size >= BATCH_BYTES or start + len(bodies) == batch.num_rows:
                    part = batch.slice(start, len(bodies))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bodies, pa.binary())], [*part.schema.names, "body"])
                    start, size, bodies = start + len(bodies), 0, []

    return listing.mapInArrow(run, schema)
