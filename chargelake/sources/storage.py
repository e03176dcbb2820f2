"""Path utilities backed by the Hadoop file system that Spark uses for each path."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from chargelake.errors import ConfigurationError, MissingInputError

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *segments: str) -> str:
    """Join ``folder`` and ``segments`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def basename(path: str) -> str:
    """Return the last segment of a path."""
    return path.rpartition("/")[2]


def parent_path(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rpartition("/")[0]


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern, sorted by path."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and have a ``_SUCCESS`` marker, sorted by path."""
    return [
        parent_path(marker)
        for marker in matching(spark, join_path(pattern, SUCCESS_MARKER))
    ]


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if nothing matches ``path``. ``what`` describes the input."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"{what} not found at {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` equals, contains or is inside ``source``, comparing qualified paths."""
    source_uri, target_uri = (
        join_path(qualify_path(spark, path), "") for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ConfigurationError(
            f"output {target} would overwrite or pollute input {source}"
        )


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise if the output path already exists."""
    if exists(spark, path):
        raise ConfigurationError(f"output {path} exists already")


def require_safe_to_overwrite(spark: SparkSession, path: str, prefix: str) -> None:
    """Raise unless every entry in the folder starts with ``prefix`` or is hidden or a marker."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    for name in (entry.getPath().getName() for entry in entries):
        if not name.startswith((prefix, "_", ".")):
            raise ConfigurationError(
                f"will not replace {path}: {name} is no output of this job"
            )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(
    spark: SparkSession, path: str, note: str = "", renew: bool = False
) -> None:
    """Write ``note`` to a marker file. Fails if it exists, unless ``renew`` allows overwriting."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, renew)) as stream:
        stream.write(note.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme, so it resolves the same way on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
