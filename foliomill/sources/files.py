"""Executor-side file I/O for mounted folders and any file system that Arrow supports."""

import errno
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_REMOTE_URI_PATTERN = re.compile(
    r"(?!file:)([a-z][a-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL
)
_LOCAL_SCHEME = re.compile(r"^file:(//)?")
_URI_UNSAFE_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STAGING_FOLDER = "_unfinished"


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Split a location into its file system and path. The path is not URL-decoded: ``%20`` is not a space."""
    remote_match = _REMOTE_URI_PATTERN.fullmatch(location)
    if remote_match is None:
        return fs.LocalFileSystem(), os.path.abspath(_LOCAL_SCHEME.sub("", location))
    scheme, authority, path = remote_match.groups()
    file_system, root = _connect(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return file_system, root.rstrip("/") + path


@cache
def _connect(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def to_spark_uri(location: str) -> str:
    """Spell a location that has a scheme as Spark does in ``_metadata.file_path``."""
    return _URI_UNSAFE_CHARS.sub(
        lambda match: quote(match.group()), _LOCAL_SCHEME.sub("file:", location)
    )


def iter_file_names(folder: str) -> Iterator[str]:
    """Yield the name of every file directly inside ``folder``."""
    file_system, path = resolve_location(folder)
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        entries = file_system.get_file_info(fs.FileSelector(path))
        yield from (entry.base_name for entry in entries if entry.is_file)


def get_file_info(location: str) -> fs.FileInfo | None:
    """Return file metadata, or None if there is no such file. Storage errors propagate so the task is retried."""
    if "\0" in location:
        return None
    file_system, path = resolve_location(location)
    try:
        info = file_system.get_file_info(path)
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    return info if info.is_file else None


def read_file(location: str) -> bytes | None:
    """Return a file's bytes, or None if there is no such file."""
    if get_file_info(location) is None:
        return None
    file_system, path = resolve_location(location)
    with file_system.open_input_file(path) as source:
        return source.read()


def create_folder(folder: str) -> None:
    file_system, path = resolve_location(folder)
    file_system.create_dir(path)


@contextmanager
def open_atomic_write(folder: str, file_name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that replaces ``folder/file_name`` only after the write succeeds.

    Data is staged in a subfolder, so partial files from a lost executor never appear in listings.
    """
    if file_name in ("", ".", "..") or "/" in file_name:
        raise ValueError(f"Not a plain file name: {file_name!r}")
    file_system, path = resolve_location(folder)
    file_system.create_dir(f"{path}/{_STAGING_FOLDER}")
    staging_path = f"{path}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
    sink = file_system.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 16
    )
    try:
        with sink:
            yield sink
        file_system.move(staging_path, f"{path}/{file_name}")
    except BaseException:
        file_system.delete_file(staging_path)
        raise
