"""Readers for side tables that every task loads in full, such as a lexicon or automaton blocks."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType

from loanflow.operators.combine import measure_table_size
from loanflow.session import BROADCAST_BYTES_KEY, get_broadcast_threshold
from loanflow.sources.storage import DataRoot

TaskReader = Callable[[], pa.Table]


def make_task_reader(root: DataRoot, name: str, schema: str) -> TaskReader:
    """Return a function that tasks call to read table ``name`` directly from shared storage.

    If only Spark can access the storage, check the table's size and broadcast it instead.
    """
    location = root.path(name)
    if _arrow_can_open(location):
        return partial(_read_arrow_table, location)
    df = root.read(name, schema)
    if (n_bytes := measure_table_size(df).n_bytes) > get_broadcast_threshold(
        root.spark
    ):
        raise ValueError(
            f"Arrow cannot open {location}, and its {n_bytes} bytes are beyond {BROADCAST_BYTES_KEY}:"
            " use a shared folder that Arrow can open, or raise that setting"
        )
    broadcast_table = root.spark.sparkContext.broadcast(df.toArrow())
    return lambda: broadcast_table.value


def _arrow_can_open(location: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(location)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_arrow_table(location: str) -> pa.Table:
    fs, path = FileSystem.from_uri(location)
    return pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
