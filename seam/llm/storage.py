"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import numpy as np
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it, for a URI or a plain path."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def create_folder(path: str) -> None:
    system, place = locate(path)
    system.create_dir(place, recursive=True)


def open_output(path: str):
    system, place = locate(path)
    return system.open_output_stream(place)


def write_array(path: str, values: np.ndarray) -> None:
    with open_output(path) as out:
        out.write(values.tobytes())


def read_array(path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the folder is mounted, read
    through the file system elsewhere."""
    system, place = locate(path)
    if system.get_file_info(place).size == 0:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, dtype=dtype, mode="r")
    with system.open_input_file(place) as source:
        return np.frombuffer(source.read(), dtype=dtype)
