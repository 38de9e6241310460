"""File I/O performed directly by Spark tasks on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


@contextmanager
def scratch_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Yield a filesystem rooted at a unique temporary directory under ``parent``, deleted on exit."""
    filesystem, root = resolve_filesystem(parent)
    scratch_path = f"{root}/scratch-{uuid.uuid4().hex}"
    filesystem.create_dir(scratch_path)
    try:
        yield fs.SubTreeFileSystem(scratch_path, filesystem)
    finally:
        filesystem.delete_dir(scratch_path)


@contextmanager
def published_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries do not duplicate the output."""
    filesystem, root = resolve_filesystem(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{root}/{name}")
