"""Files in the cluster's shared storage, opened from inside tasks."""

from __future__ import annotations

import re

import pyarrow.fs


def filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a Hadoop-style path (``file:/a``, ``hdfs://...``, ``/a``) and the path in it."""
    if not re.match(r"[A-Za-z][\w+.-]*:", path):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
