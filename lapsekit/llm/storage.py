"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow.fs as pafs


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


@contextmanager
def new_file(folder: str, name: str):
    """Write a file that appears under its name once it is complete.

    A task that is run again replaces the file by the same content.
    """
    system, path = _open(folder)
    system.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, f"{path}/{name}")


def file_names(folder: str) -> set[str]:
    """The files of a folder, from one listing."""
    system, path = _open(folder)
    return {f.base_name for f in system.get_file_info(pafs.FileSelector(path, allow_not_found=True)) if f.is_file}


def mapped(folder: str, name: str, dtype) -> np.ndarray:
    """A file as an array: memory-mapped where the folder is mounted, else read whole."""
    system, path = _open(folder)
    file = f"{path}/{name}"
    if isinstance(system, pafs.LocalFileSystem):
        if not system.get_file_info(file).size:
            return np.empty(0, dtype)
        return np.memmap(file, dtype, "r")
    with system.open_input_file(file) as source:
        return np.frombuffer(source.read(), dtype)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write several arrays, flattened, as one file: the length of a description, the description, and the arrays."""
    kinds, at, held = {}, 0, []
    for key, array in arrays.items():
        raw = array.tobytes()
        kinds[key] = (array.dtype.str, at, array.size)
        held.append(raw + bytes(-len(raw) % 8))
        at += len(held[-1])
    head = json.dumps(kinds).encode()
    head += b" " * (-len(head) % 8)
    with new_file(folder, name) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for raw in held:
            out.write(raw)


def mapped_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of one file, as ``mapped`` reads it; they share one file handle."""
    raw = mapped(folder, name, np.uint8)
    start = 8 + int.from_bytes(raw[:8].tobytes(), "little")
    kinds = json.loads(raw[8:start].tobytes())
    return {key: raw[start + at:start + at + count * np.dtype(kind).itemsize].view(kind) for key, (kind, at, count) in kinds.items()}
