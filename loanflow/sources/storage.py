"""Storage for a job's tables, JSON documents and fitted ML stages."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from json import JSONDecodeError
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanflow.frames import get_shared_dir
from loanflow.session import run_concurrently
from loanflow.sources import files

_OUTPUT_METADATA_DIR = "_outputs"


@dataclass(frozen=True)
class DataRoot:
    """The base directory for a job's named inputs and outputs.

    A rerun overwrites previous outputs and nothing else: each output has a marker file in a hidden
    sibling directory, and writing to an existing path with no marker fails. A scratch root
    (``is_scratch``) was created by the current run, so it needs no markers.
    """

    spark: SparkSession
    location: str
    is_scratch: bool = False

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "DataRoot":
        """Return the root at ``location``, which may be relative to the working directory."""
        return cls(spark, files.qualify_path(spark, location))

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "DataRoot":
        """Return a new, empty root in the shared directory, for runs that do not specify one."""
        return cls(
            spark,
            f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}",
            is_scratch=True,
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``, which must be strictly inside the root."""
        if ":" in name or any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name something inside the data root")
        return f"{self.location.rstrip('/')}/{name}"

    def input_path(self, name: str) -> str:
        """Resolve the input ``name`` against the root, unless it is an absolute path or URI."""
        return (
            name
            if name.startswith("/") or ":/" in name
            else self.path(name.rstrip("/"))
        )

    def child(self, name: str) -> "DataRoot":
        """Return a root for the subdirectory ``name``."""
        return DataRoot(self.spark, self.path(name), self.is_scratch)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.input_path(name))

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> None:
        """Write ``df`` as the Parquet table ``name``, passing ``options`` to the writer.

        A rerun overwrites the table, whether or not the previous write completed.
        """
        writer = df.write.mode("overwrite").options(**(options or {}))
        writer.partitionBy(list(partition_by)).parquet(self._claim(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table with `store` and read it back."""
        self.store(name, df, partition_by)
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write several independent tables concurrently."""
        writes = [
            partial(self.store, name, df, partition_by) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def append_once(
        self, name: str, subdir: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to a table as ``subdir`` unless it exists. Staging hides partial writes."""
        path = self._claim(name)
        if not files.exists(self.spark, f"{path}/{subdir}"):
            staging_path = f"{path}/_incoming-{uuid.uuid4().hex}"
            df.write.partitionBy(list(partition_by)).parquet(staging_path)
            files.move(self.spark, staging_path, f"{path}/{subdir}")

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Iterable[int]
    ) -> None:
        """Overwrite selected partitions of a table with ``df``, leaving the others unchanged.

        ``df`` is evaluated twice. Partitions in ``values`` with no rows in ``df`` are truncated.
        """
        path = self._claim(name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(path)
        for value in {*values} - {
            row[0] for row in df.select(column).distinct().collect()
        }:
            df.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{column}={value:d}"
            )

    def protect(self, inputs: Iterable[str], outputs: Iterable[str]) -> None:
        """Raise ``ValueError`` if writing an output would overwrite one of the job's inputs."""
        for input_name, output_name in product(inputs, outputs):
            input_path = self.input_path(input_name)
            output_path = self.path(output_name)
            if files.is_subpath(self.spark, input_path, output_path):
                raise ValueError(
                    f"writing {output_path} would replace the input {input_path}"
                )

    def is_committed(self, name: str) -> bool:
        """Return whether the table ``name`` was fully written."""
        return files.is_committed(self.spark, self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document."""
        files.write_json(self.spark, self._claim(name), document)

    def read_json(self, name: str, default: Any = None) -> Any:
        """Read a small JSON document, or return ``default`` if it is missing or partly written."""
        path = self.path(name)
        try:
            return (
                files.read_json(self.spark, path)
                if files.exists(self.spark, path)
                else default
            )
        except JSONDecodeError:
            return default

    def write_state(self, name: str, state: dict) -> None:
        """Replace a small state document so that a crash leaves either the old or the new state.

        Writes alternate between two files, so no atomic rename or directory listing is needed.
        """
        version = self._latest_state(name)["number"] + 1
        self.write_json(
            f"{name}.{version % 2}.json", {"number": version, "state": state}
        )

    def read_state(self, name: str) -> dict | None:
        """Return the latest state written by `write_state`, or None if there is none."""
        return self._latest_state(name)["state"]

    def save(self, name: str, stage: MLWritable) -> str:
        """Save a ``pyspark.ml`` stage and return the path to pass to its ``load`` method."""
        stage.write().session(self.spark).overwrite().save(self._claim(name))
        return self.path(name)

    def _latest_state(self, name: str) -> dict:
        default = {"number": -1, "state": None}
        documents = [self.read_json(f"{name}.{slot}.json", default) for slot in (0, 1)]
        return max(documents, key=lambda document: document["number"])

    def _claim(self, name: str) -> str:
        """Register an output and return its path. Raise if it exists but is not a job output."""
        path = self.path(name)
        parent_dir, _, basename = path.rpartition("/")
        marker_path = f"{parent_dir}/{_OUTPUT_METADATA_DIR}/{basename}"
        if not self.is_scratch and not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not the output of a job, so it is not replaced"
                )
            files.write_json(self.spark, marker_path, basename)
        return path
