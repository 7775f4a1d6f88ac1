"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark writes to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """File system wrapper that resolves paths with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str, prefix: str) -> list[str]:
        """List the names of the directory entries that start with ``prefix``."""
        fs, pattern = self._locate(f"{directory}/{prefix}*")
        return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file by renaming a temporary file, so a partial write is never visible at ``path``."""
        self.move(self._draft(path, text), path)

    def replace_text(self, path: str, text: str) -> None:
        """Like ``create_text``, but overwrite any existing file with a single rename."""
        if not self.exists(path):
            self.create_text(path, text)
            return
        fs, hadoop_path = self._locate(path)
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._configuration
        )
        file_context.rename(
            self._path(self._draft(path, text)), hadoop_path, rename_options
        )

    def _draft(self, path: str, text: str) -> str:
        temp_path = f"{path}.{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    @contextmanager
    def work_folder(
        self, parent: str, prefix: str, keep_on_error: bool = False
    ) -> Iterator[str]:
        """Yield a unique temporary directory and delete it on exit. This class never deletes any other directory."""
        path = f"{parent}/{prefix}{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        succeeded = False
        try:
            yield path
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                fs.delete(hadoop_path, True)
