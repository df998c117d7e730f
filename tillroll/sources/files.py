"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Format the paths in the JVM as {folder/a,folder/b}, so that even a long listing takes a single Py4J call.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[
        1:
    ]


def list_partition_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return N for each child of the folder named ``prefix=N``, in descending order."""
    name_parts = (name.partition("=") for name in children(spark, folder))
    return sorted(
        (int(value) for key, _, value in name_parts if key == prefix), reverse=True
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Fail if it already exists."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fail if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, source)
    return fs.rename(hadoop_path, _resolve_path(spark, target)[1])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Callers must only pass folders that they created in the same run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
