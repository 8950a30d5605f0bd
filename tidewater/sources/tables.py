"""Lake tables on disk.

A lake folder holds one Parquet table per name, stored as ``<name>.parquet``
(a file or a folder of part files). Jobs that add loads write into a second
lake folder of the same layout; :class:`Lake` reads a table as the union of
its copies across folders, so given data and new loads are read together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tidewater.session import configure

RAW_REPOS = "raw_repos"
RAW_REPOS_EARLY = "raw_repos_early"
RAW_REPO_TOPICS = "raw_repo_topics"
LOAD_LEDGER = "load_ledger"
CURSOR_STATE = "cursor_state"
SCHEMA_VERSIONS = "schema_versions"
API_PAGES = "api_pages"

LAKE_TABLES = (
    API_PAGES,
    RAW_REPOS,
    RAW_REPOS_EARLY,
    RAW_REPO_TOPICS,
    LOAD_LEDGER,
    CURSOR_STATE,
    SCHEMA_VERSIONS,
)

#: The folder column of tables written load by load, see ``operators.loader.write_loads``.
WRITE = "_write"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or ``None`` when nothing was written at ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a lake folder."""
    return spark.read.parquet(table_path(folder, name)).drop(WRITE)


class Lake:
    """The tables of one or more lake folders, read as one lake.

    The last folder is the one jobs write to. A table missing from a folder
    is skipped; a table missing from every folder raises ``AnalysisException``.
    Each table is resolved once per ``Lake`` (its file listing and schema are
    read once); a job that writes opens a new ``Lake`` to see what it wrote.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = configure(spark)
        self.folders = [folders] if isinstance(folders, str) else list(folders)
        self._resolved: dict[str, list[DataFrame]] = {}

    @property
    def out(self) -> str:
        return self.folders[-1]

    def path(self, name: str) -> str:
        return table_path(self.out, name)

    def _copies(self, name: str) -> list[DataFrame]:
        if name not in self._resolved:
            self._resolved[name] = self._find(name)
        return self._resolved[name]

    def _find(self, name: str) -> list[DataFrame]:
        found = []
        for folder in self.folders:
            try:
                found.append(read_table(self.spark, folder, name))
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
        return found

    def has(self, name: str) -> bool:
        return bool(self._copies(name))

    def table(self, name: str) -> DataFrame:
        copies = self._copies(name)
        if not copies:
            raise AnalysisException(f"[PATH_NOT_FOUND] table {name} is in none of {self.folders}")
        first = copies[0]
        for other in copies[1:]:
            first = first.unionByName(other, allowMissingColumns=True)
        return first

    def with_tables(self, **tables: DataFrame) -> Lake:
        """This lake with other contents for the tables named."""
        other = Lake(self.spark, self.folders)
        other._resolved = self._resolved | {name: [df] for name, df in tables.items()}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in LAKE_TABLES:
            return self.table(name)
        raise AttributeError(name)
