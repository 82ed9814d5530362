"""Publish job outputs atomically, so readers never see a partial run.

Each run writes a new version directory under the output location and adds a marker file once all
its files are written. Readers use the latest marked version. A rerun therefore supersedes the
previous output, an interrupted write leaves it readable, and no job ever deletes a file. Nothing
is renamed either, so this also works on object stores.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

PUBLISH_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d{6,})-[0-9a-f]{8}")
_MAX_OPEN_FILES = 8


def join_path(location: str, *parts: str) -> str:
    """Append the path segments ``parts`` to ``location``."""
    return "/".join([location.rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, so other jobs can resolve it."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``, which may be a glob pattern."""
    file_system, path = _resolve(spark, location)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def filter_files_by_content_prefix(
    spark: SparkSession, file_uris: Iterable[str], prefix: bytes
) -> list[str]:
    """Return the URIs of files whose content, decompressed if needed, starts with ``prefix``."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    new_path = hadoop.fs.Path
    codecs = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def match_prefix(uri: str) -> str | None:
        path = new_path(unquote(uri))
        codec = codecs.getCodec(path)
        raw_stream = path.getFileSystem(hadoop_conf).open(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return uri if all(stream.read() == byte for byte in prefix) else None

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(filter(None, pool.map(match_prefix, file_uris)))


def list_child_names(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """List the names in a directory that match a glob ``pattern``; empty if it does not exist."""
    file_system, path = _resolve(spark, join_path(location, pattern))
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def _list_versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    matches = filter(
        None,
        map(_VERSION_PATTERN.fullmatch, list_child_names(spark, location, "v[0-9]*")),
    )
    return sorted(
        ((int(match[1]), join_path(location, match[0])) for match in matches),
        reverse=True,
    )


def published_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the published version directories at ``location``, newest first."""
    for _, version_dir in _list_versions(spark, location):
        if exists(spark, join_path(version_dir, PUBLISH_MARKER)):
            yield version_dir


def current(spark: SparkSession, location: str, description: str = "data") -> str:
    """Return the path of the latest published version, or ``location`` itself if unversioned.

    Raises ``FileNotFoundError`` if the location does not exist or has only unpublished versions.
    """
    if _list_versions(spark, location):
        read_path = next(published_versions(spark, location), None)
    else:
        read_path = location if exists(spark, location) else None
    if read_path is None:
        raise FileNotFoundError(f"No {description} found at {location}")
    return read_path


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version directory to write into, and publish it if the block succeeds."""
    next_version = 1 + max(
        (version for version, _ in _list_versions(spark, location)), default=0
    )
    version_dir = join_path(location, f"v{next_version:06d}-{uuid.uuid4().hex[:8]}")
    yield version_dir
    file_system, marker = _resolve(spark, join_path(version_dir, PUBLISH_MARKER))
    file_system.create(marker, False).close()
    log.info("Published %s", version_dir)
