"""File utilities that can run on executors, for any Arrow-supported filesystem (local, HDFS, S3, GCS)."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable

from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def without_wildcards(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat them literally."""
    return re.sub(r"[*?\[\]{}\\]", lambda match: "\\" + match[0], path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for ``path`` and the path within it. As in Spark, paths are not URL-decoded."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    scheme, _, rest = path.partition("://")
    authority, _, key = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, posixpath.join(root, key).rstrip("/")


def list_children(directory: str) -> list[fs.FileInfo]:
    """List a directory's immediate children, sorted by name. Return an empty list if it does not exist."""
    filesystem, fs_path = resolve_filesystem(directory)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def is_hidden(name: str) -> bool:
    """Return whether Spark treats a file or directory with this name as metadata rather than data."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file, then rename it so that readers never see a partial write."""
    filesystem, fs_path = resolve_filesystem(path)
    directory = posixpath.dirname(fs_path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, fs_path)
