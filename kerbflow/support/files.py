"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# URI schemes of object stores, where a new object becomes visible only once it is fully written.
OBJECT_STORE_SCHEMES = {"gs", "s3", "s3a"}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_unique_name(label: str) -> str:
    """Return a unique file or directory name prefixed with ``label``."""
    return f"{label}-{uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which is independent of the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write(fs: JavaObject, hadoop_path: JavaObject, text: str) -> None:
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small UTF-8 file, so readers never see a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    scheme = fs.getUri().getScheme()
    temp_path = hadoop_path.suffix(f".{make_unique_name('draft')}")
    if scheme in OBJECT_STORE_SCHEMES:
        _write(fs, hadoop_path, text)
    elif scheme == "file":
        # Bypass Hadoop's checksum file, which cannot be replaced atomically with the data file.
        raw_fs = fs.getRawFileSystem()
        _write(raw_fs, temp_path, text)
        if not raw_fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not replace {path}")
    else:
        _write(fs, temp_path, text)
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, hadoop_path, rename_options)
