"""Persistence for ``pyspark.ml`` stages whose state includes DataFrames."""

from dataclasses import fields
from importlib import import_module

from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanflow.sources import files


class SavedStage(Params, MLWritable, MLReadable):
    """Base class that adds ``save`` and ``load`` to dataclass stages.

    MLlib's default writer stores all state in one JSON document, which cannot hold a dictionary of
    millions of levels. Here DataFrame fields are stored as Parquet, nested stages in their own
    subdirectories, and only plain values as JSON. These stages also work in a ``PipelineModel``.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        if files.exists(self.sparkSession, f"{path}/metadata"):
            raise FileExistsError(
                f"a stage is already saved at {path}; use write().overwrite()"
            )
        metadata = {
            "class": _qualified_class_name(type(self.stage)),
            "uid": self.stage.uid,
        }
        metadata |= {"values": {}, "tables": {}, "stages": {}}
        for name in (field.name for field in fields(self.stage) if field.init):
            value = getattr(self.stage, name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                metadata["tables"][name] = value.schema.jsonValue()
            elif isinstance(value, MLWritable):
                value.write().session(self.sparkSession).save(f"{path}/{name}")
                metadata["stages"][name] = _qualified_class_name(type(value))
            else:
                metadata["values"][name] = value
        # Write the metadata last so that an interrupted save cannot be loaded.
        files.write_json(self.sparkSession, f"{path}/metadata", metadata)


class _StageReader(MLReader):
    def __init__(self, stage_class: type[SavedStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> SavedStage:
        spark = self.sparkSession
        metadata = files.read_json(spark, f"{path}/metadata")
        if metadata["class"] != _qualified_class_name(self.stage_class):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not {self.stage_class.__name__}"
            )
        state = metadata["values"]
        for name, schema in metadata["tables"].items():
            state[name] = spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
        for name, class_name in metadata["stages"].items():
            module, _, attribute = class_name.rpartition(".")
            reader = getattr(import_module(module), attribute).read()
            state[name] = reader.session(spark).load(f"{path}/{name}")
        stage = self.stage_class(**state)
        stage.uid = metadata["uid"]
        return stage


def _qualified_class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"
