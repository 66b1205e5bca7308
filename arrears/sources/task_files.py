"""PyArrow access to shared storage for Python code running inside Spark tasks."""

import os
import re

from pyarrow import fs

from arrears.operators.parallel import pickle_module_by_value

pickle_module_by_value(__name__)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it.

    Supports mounted directories, HDFS, S3, Google Cloud Storage and Azure storage. Any other
    scheme raises an error.
    """
    if path.startswith("file:") or not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
