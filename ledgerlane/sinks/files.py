"""Write whole files from Spark tasks, straight into the target's own file system.

A task may run twice, or be lost halfway.  So a file is written under a name
of its own and takes its final name when it is complete; a second run of the
task puts the same content in its place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; a plain path is local."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def complete_file(store: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """A stream to write to; ``path`` appears, or is replaced, when the block ends without an error."""
    folder, _, name = path.rpartition("/")
    part = f"{folder}/_{name}.{uuid.uuid4().hex[:8]}"
    done = False
    try:
        with store.open_output_stream(part, compression=None) as out:
            yield out
        store.move(part, path)
        done = True
    finally:
        if not done and store.get_file_info(part).type != fs.FileType.NotFound:
            store.delete_file(part)
