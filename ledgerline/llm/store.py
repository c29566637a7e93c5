"""Files in the shared work folder that Spark's own writers have no format for."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(path: str) -> fs.FileSystem:
    """A file system whose paths start at ``path``: a local path or a URI (file, hdfs, s3, gs).

    The folder is created if it does not exist.
    """
    store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
    store.create_dir(inner, recursive=True)
    return fs.SubTreeFileSystem(inner, store)
