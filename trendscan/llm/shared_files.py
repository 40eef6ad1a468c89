"""Files that tasks write and read themselves, in the folder all executors share."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def create(folder: str, name: str) -> tuple[str, fs.FileSystem, str]:
    """A new file's full path, and its file system and path there. The name is
    unique to this attempt of a task, so a repeated task never touches the
    first one's file; readers open only the files that ended tasks report."""
    stem, suffix = os.path.splitext(name)
    path = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    system, local = locate(path)
    system.create_dir(os.path.dirname(local), recursive=True)
    return path, system, local


def locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)
