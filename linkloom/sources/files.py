"""Directory operations on whichever file system Spark is configured for (HDFS, S3, local)."""

from pyspark.sql import SparkSession

from linkloom.plans.introspect import get_jvm_class


class Folder:
    """A directory that may not exist yet. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = get_jvm_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._qualified().toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._qualified().toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._fs.globStatus(self._locate(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers only pass names they created in the same run."""
        self._fs.delete(self._locate(name), True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file under a temporary name and rename it, so it only appears complete."""
        temp_name = f"{name}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _qualified(self):
        return self._fs.makeQualified(self._hadoop_path(self.path))

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
