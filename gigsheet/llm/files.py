"""Direct file I/O from tasks, for formats that have no Spark data source."""

import os
import uuid
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a seekable input file on any file system that Arrow supports."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def create_part_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named part file, so a task retry cannot overwrite an earlier attempt's file.

    The task returns its file names as rows. Spark keeps the output of only one attempt, so files
    orphaned by a lost executor never appear in the resulting file list.
    """
    uri = f"{folder_uri}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return uri, file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file on the submitting machine, by default from ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / default_name).read_bytes()
