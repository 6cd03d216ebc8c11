"""Files that tasks write to and read from the folder shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def committed(path: str) -> Iterator:
    """Open ``path`` for writing under a temporary name, and rename it when the block ends well.

    A task that runs twice, or dies half-way, therefore never leaves a partial
    file under the final name, and equal attempts replace each other.
    """
    system, final = fs.FileSystem.from_uri(path)
    system.create_dir(final.rpartition("/")[0], recursive=True)
    temporary = f"{final}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, final)


def whole(path: str) -> bytes:
    """The content of a file that ``committed`` wrote."""
    system, final = fs.FileSystem.from_uri(path)
    with system.open_input_stream(final, compression=None) as file:
        return file.read()
