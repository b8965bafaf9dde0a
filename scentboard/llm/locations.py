"""Resolve Spark file URIs to PyArrow filesystems on executors."""

from pyarrow.fs import FileSystem

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a percent-encoded Spark URI to use the scheme that ``pyarrow.fs`` expects."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def resolve_executor_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's filesystem and path. Credentials come from the executor's environment."""
    return FileSystem.from_uri(to_arrow_uri(uri))
