"""Path and file utilities backed by the same Hadoop FileSystem that Spark uses for each path."""

import posixpath
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that forces the success marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

join = posixpath.join


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Return the first ``size`` decompressed bytes of a table's first non-empty file, or ``b""`` if there is none."""
    input_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    for fs, hadoop_path in (
        _resolve_hadoop_path(spark, unquote(uri)) for uri in sorted(input_files)
    ):
        codec_factory = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(fs.getConf())
        codec = codec_factory.getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            if head := bytes(stream.readNBytes(size)):
                return head
    return b""


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of a file or of a directory's success marker, or ``None`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return get_modification_time(
        spark, path if fs.isFile(hadoop_path) else join(path, SUCCESS_MARKER)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode("utf-8"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to ``new_path``, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def replace_file(spark: SparkSession, path: str, target: str) -> None:
    """Replace ``target`` with a fully written file, atomically if the file system supports it."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    source_path, target_path = (
        fs.makeQualified(p)
        for p in (source_path, _resolve_hadoop_path(spark, target)[1])
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(source_path.toUri(), fs.getConf())
    file_context.rename(source_path, target_path, rename_options)


class TempDirectory:
    """A uniquely named temporary directory, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"scratch-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
