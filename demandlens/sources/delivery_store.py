"""A table gathered from deliveries whose columns and number types change over time, kept in few files.

The store is a folder of parts.  Each delivery is a part; so is each larger file set
that small parts were merged into.  A part counts once its ``info`` is written,
which is the last step, so whatever a stopped run leaves behind is ignored and
written again.  Merged parts are not deleted: the part that replaces them says so,
and readers leave them out.
"""

from __future__ import annotations

import hashlib
import json
from typing import Dict, List, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from demandlens.sources.stores import path_exists

INFO = "name string, columns string, bytes long, replaces array<string>"
FILE_BYTES = 256 << 20
#: Number types from narrow to wide, and the pairs of which neither holds all values of the other.
_WIDER = {"tinyint": 0, "smallint": 1, "int": 2, "bigint": 3, "float": 4, "double": 5}
_LOSSY = {frozenset(p) for p in (("bigint", "double"), ("bigint", "float"), ("int", "float"))}


def merged_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """All columns by name; of two number types the wider one.

    Raises ValueError where one type can't hold the values of the other.
    """
    found: Dict[str, T.DataType] = {}
    for field in (f for s in schemas for f in s.fields):
        old = found.setdefault(field.name, field.dataType)
        a, b = old.simpleString(), field.dataType.simpleString()
        if a != b:
            if a not in _WIDER or b not in _WIDER or frozenset((a, b)) in _LOSSY:
                raise ValueError(f"column {field.name}: {a} and {b} have no common type")
            found[field.name] = max(old, field.dataType, key=lambda t: _WIDER[t.simpleString()])
    return T.StructType([T.StructField(n, t) for n, t in found.items()])


def _folder_bytes(spark: SparkSession, path: str) -> int:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def _write_part(rows: DataFrame, store: str, name: str, replaces: Sequence[str] = ()) -> None:
    spark, part = rows.sparkSession, f"{store}/{quote(name, safe='')}"
    rows.write.mode("overwrite").parquet(f"{part}/data")
    info = Row(name, rows.schema.json(), _folder_bytes(spark, f"{part}/data"), list(replaces))
    spark.createDataFrame([info], INFO).coalesce(1).write.mode("overwrite").parquet(f"{part}/info")


def live_parts(spark: SparkSession, store: str) -> List[Row]:
    """The parts that hold the store's rows now, one small record each."""
    if not path_exists(spark, store):
        return []
    infos = spark.read.schema(INFO).option("pathGlobFilter", "*.parquet").parquet(f"{store}/*/info").collect()
    gone = {name for info in infos for name in info["replaces"]}
    return sorted((i for i in infos if i["name"] not in gone), key=lambda i: i["name"])


def append_delivery(rows: DataFrame, store: str, name: str) -> bool:
    """Adds a delivery under its ``name``; one that is already there stays as it is and False is returned."""
    if path_exists(rows.sparkSession, f"{store}/{quote(name, safe='')}/info/_SUCCESS"):
        return False
    _write_part(rows, store, name)
    return True


def _rows_of(spark: SparkSession, store: str, parts: Sequence[Row]) -> DataFrame:
    schema = merged_schema([T.StructType.fromJson(json.loads(p["columns"])) for p in parts])
    # Files keep their own columns and types; the reader fills in NULL and widens.
    return spark.read.schema(schema).parquet(*[f"{store}/{quote(p['name'], safe='')}/data" for p in parts])


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """All rows of all deliveries, with every column any of them had."""
    return _rows_of(spark, store, live_parts(spark, store))


def merge_small_parts(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES) -> int:
    """Merges parts smaller than half a file into full files; returns how many parts that replaced.

    The new part is named after those it replaces, so a merge that was stopped is
    written again to the same place.
    """
    small = [p for p in live_parts(spark, store) if 2 * p["bytes"] < file_bytes]
    if len(small) < 2:
        return 0
    names = [p["name"] for p in small]
    files = -(-sum(p["bytes"] for p in small) // file_bytes)
    merged = "merged-" + hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]
    _write_part(_rows_of(spark, store, small).coalesce(files), store, merged, names)
    return len(names)
