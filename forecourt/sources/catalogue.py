"""Register a warehouse in the Spark catalog, making it visible to all sessions that share it.

Models live in the schema `<name>` and raw tables in `<name>_raw`. Each stored table is a view
over the directories of its latest version, which are external tables in `<name>_files`. Altering
a view is atomic, so a query against it sees either the old version or the new one.
"""

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.storage import Folder

_NAMESPACE_NAME_FILE = "catalogue/name"


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:20]


class Namespace:
    """The catalog schemas of the warehouse at `root`.

    The name is fixed when the warehouse is first published. The default is derived from the
    warehouse location, so it is unique to each warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        if name is not None and not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"Not a name of lower-case letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, root)
        self._wanted = name
        self._stored, self._exists = None, False

    @property
    def name(self) -> str:
        """The name of the schema containing the staging views and the fact table."""
        if self._stored is None and self.folder.holds(_NAMESPACE_NAME_FILE):
            self._stored = self.folder.read_text(_NAMESPACE_NAME_FILE)
        return (
            self._stored or self._wanted or f"warehouse_{_hash_path(self.folder.uri)}"
        )

    def _owner(self, schema: str) -> str | None:
        if not self.spark.catalog.databaseExists(schema):
            return None
        return self.spark.catalog.getDatabase(schema).description or ""

    def exists(self) -> bool:
        """Return whether this warehouse's schemas exist in the session catalog."""
        if not self._exists and self.folder.holds(_NAMESPACE_NAME_FILE):
            self._exists = self._owner(self.name) == self.folder.uri
        return self._exists

    def create_if_absent(self) -> None:
        """Create any missing schemas. Raise `ValueError` on a name conflict."""
        if self._wanted not in (None, self.name):
            raise ValueError(
                f"The warehouse at {self.folder.uri} is named {self.name}."
            )
        if self.exists():
            return
        schemas = [f"{self.name}_files", f"{self.name}_raw", self.name]
        if conflicts := [
            s for s in schemas if self._owner(s) not in (None, self.folder.uri)
        ]:
            raise ValueError(
                f"The schema {conflicts[0]} doesn't belong to {self.folder.uri}."
            )
        if not self.folder.holds(_NAMESPACE_NAME_FILE):
            self.folder.create_text(_NAMESPACE_NAME_FILE, self.name)
        for schema in schemas:
            # The schema location contains no data, so dropping the schema causes no data loss.
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT :owner LOCATION :folder",
                {
                    "owner": self.folder.uri,
                    "folder": f"{self.folder.uri}/catalogue/{schema}.db",
                },
            )
        self._exists = True

    def _entry(self, path: str) -> str:
        return f"{self.name}_files.folder_{_hash_path(path)}"

    def table_over(self, path: str, schema: StructType, bucket_spec: str = "") -> str:
        """Register an immutable Parquet directory as an external table and return its name."""
        name = self._entry(path)
        ddl = f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {bucket_spec}"
        self.spark.sql(f"{ddl} LOCATION :path", {"path": path})
        return name

    def forget(self, path: str) -> None:
        """Drop the external table registered by `table_over` without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(path)}")

    def point(self, view: str, query: str) -> None:
        """Create or update `view` with `query` as its definition."""
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE OR REPLACE VIEW"
        )
        self.spark.sql(f"{command} {view} AS {query}")
