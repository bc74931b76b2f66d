"""NumPy arrays in files that all executors share, opened as memory maps.

The folder is the one the session names for checkpoints.  A file appears under its
final name only when complete, and every attempt of a task writes a file of its own.
Where the folder is not a mounted one, a file is copied to an unlinked temporary
file before it is mapped.
"""

from __future__ import annotations

import json
import mmap
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Stores ``arrays`` in one new file of ``folder`` and returns its path."""
    store, base = _locate(folder)
    store.create_dir(base, recursive=True)
    name, at, index = uuid.uuid4().hex, 0, {}
    for key, array in arrays.items():
        index[key] = (str(array.dtype), len(array), at)
        at += -(-array.nbytes // 8) * 8
    header = json.dumps(index).encode()
    header = header.ljust(-(-(len(header) + 8) // 8) * 8 - 8)
    with store.open_output_stream(f"{base}/.{name}") as out:
        out.write(len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            out.write(np.ascontiguousarray(array).tobytes().ljust(-(-array.nbytes // 8) * 8, b"\0"))
    store.move(f"{base}/.{name}", f"{base}/{name}")
    return f"{folder}/{name}"


def open_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of one file, read from the map as they are used."""
    store, local = _locate(path)
    if isinstance(store, fs.LocalFileSystem):
        file = open(local, "rb")
    else:
        file = tempfile.TemporaryFile()
        with store.open_input_stream(local) as source:
            while part := source.read(1 << 22):
                file.write(part)
        file.flush()
    with file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    size = int.from_bytes(data[:8], "little")
    return {key: np.frombuffer(data, kind, n, 8 + size + at) for key, (kind, n, at) in json.loads(data[8:8 + size]).items()}
