"""Plain arrays as files in the shared folder, mapped into memory by workers.

A mapped file takes no memory of its own: the system reads the pages that are
searched and drops them when memory is short.
"""

from __future__ import annotations

import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from tidemark.sources.tables import join


class ArrayFile(NamedTuple):
    path: str
    kind: str
    size: int


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, by the names that Spark uses for it,
    and the path there."""
    scheme, _, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    elif scheme == "dbfs":
        uri = f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(uri)


def save_array(folder: str, values: np.ndarray) -> ArrayFile:
    """Writes the array under a new name, so attempts of a task don't meet."""
    path = join(folder, f"{uuid.uuid4().hex}.bin")
    store, place = file_store(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place) as out:
        out.write(np.ascontiguousarray(values))
    return ArrayFile(path, values.dtype.str, len(values))


@lru_cache(maxsize=128)
def open_array(path: str, kind: str, size: int) -> np.ndarray:
    """Maps a file of ``save_array``. Where the shared folder isn't mounted, the
    file is read instead."""
    if not size:
        return np.empty(0, kind)
    store, place = file_store(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(place, kind, "r", shape=(size,))
    with store.open_input_file(place) as source:
        return np.frombuffer(source.read(), kind)
