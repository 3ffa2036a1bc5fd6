"""File utilities built on the Hadoop FileSystem API, so that they work wherever Spark can read and write."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder entries that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{fs.makeQualified(hadoop_path).getParent()}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/vasculum-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class UniqueFolder:
    """A new, uniquely named ``path`` under ``parent``. It holds no pre-existing data, so it is safe to remove."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
