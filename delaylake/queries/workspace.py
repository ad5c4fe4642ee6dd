"""An isolated workspace for the tables and streaming checkpoints of a single query run."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from delaylake.errors import MissingTableError
from delaylake.sources.extracts import extract_path, read_extract
from delaylake.sources.topics import FolderTopic, Start
from delaylake.streaming.batches import StreamConfig
from delaylake.tables import catalog, scratch
from delaylake.tables.files import SharedPath


class Workspace:
    """The input extracts and scratch output database of a query run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._name = f"delaylake_{uuid.uuid4().hex}"

    def extract(self, name: str) -> DataFrame:
        """Read the named extract."""
        return read_extract(self._spark, self._data_dir, name)

    def extract_as_table(self, name: str) -> str:
        """Register an extract as a temporary view, without copying it, and return the view name."""
        view = f"{self._name}_{name}"
        self.extract(name).createOrReplaceTempView(view)
        return view

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace database."""
        return f"{self._database}.{name}"

    def folder(self, name: str) -> str:
        """Return the path of a directory under the workspace root."""
        return f"{self._root}/{name}"

    @property
    def run(self) -> StreamConfig:
        """Configuration for a stream that processes all available messages and then stops."""
        return StreamConfig(self.folder("progress"), catch_up=True)

    def messages(self) -> DataFrame:
        """Read the ``live_messages`` extract as a stream, starting from the earliest message."""
        path = extract_path(self._data_dir, "live_messages")
        if not SharedPath(self._spark, path).exists():
            raise MissingTableError(f"there is no extract at {path}")
        return FolderTopic(path, Start.EARLIEST).stream(self._spark, self.run.progress)

    @cached_property
    def _root(self) -> str:
        return scratch.new_folder(self._spark)

    @cached_property
    def _database(self) -> str:
        catalog.open_database(self._spark, self._name, self.folder("tables"))
        return self._name
