"""A minimal wrapper around the Hadoop FileSystem API for any Hadoop-compatible storage."""

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI for use with non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def is_read_by(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is under this directory."""
        uri = self._files.makeQualified(self._path).toUri()
        dir_prefix = f"//{uri.getRawAuthority() or ''}{uri.getRawPath()}/"
        return any(dir_prefix in input_file for input_file in df.inputFiles())

    def count(self, pattern: str) -> int:
        """Count the direct children that match the glob ``pattern``."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def merge_into(self, target: "Location") -> None:
        """Recursively move this directory's non-hidden contents into ``target`` without overwriting."""
        for name in self.names("[!_.]*"):
            if (target / name).exists():
                (self / name).merge_into(target / name)
            else:
                (self / name).move_to(target / name)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []


class TemporaryDirectory(Location):
    """A directory that is created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self} is not new, so it cannot be temporary")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
