"""Number arrays in the shared folder, memory-mapped by the workers that read them."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_array(uri: str, array: np.ndarray) -> None:
    """Store an array under ``uri``; a task that runs twice writes the same file again."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0])
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).view(np.uint8).data)
    store.move(part, path)


@functools.lru_cache(maxsize=4096)
def read_array(uri: str, dtype: str) -> np.ndarray:
    """Map an array into memory; pages are read when used and shared between workers.

    From a store without local files, the array is first copied to a nameless
    temporary file, which ends with the worker.
    """
    store, path = _resolve(uri)
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype=dtype, mode="r")
