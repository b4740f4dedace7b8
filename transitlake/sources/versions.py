"""Tables on plain Parquet that change all at once.

Every write goes into a folder of its own under ``data/``. A version is one small file under
``_versions/`` that names the folders, or partitions of them, which make up the table. The
newest version is the table. A job that stops before its version file is there leaves the table
as it was, and files in use are never overwritten, so a job may read the table that it replaces.
Earlier versions stay readable until somebody removes their folders. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transitlake.plans import fs


@dataclass(frozen=True)
class Write:
    """A folder of files, and those of its partitions that are in use."""

    folder: str
    parts: tuple[str, ...]
    #: No partition has been replaced since.
    whole: bool = True


@dataclass(frozen=True)
class Version:
    number: int = 0
    writes: tuple[Write, ...] = ()
    #: Facts about the rows that are switched together with them.
    notes: dict = field(default_factory=dict)


def _file(root: str, number: int) -> str:
    return f"{root}/_versions/{number:012d}.json"


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Published versions, oldest first."""
    names = fs.list_files(spark, f"{root}/_versions")
    return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())


def load(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """A published version, the newest by default; one without writes if there is none."""
    if number is None:
        number = max(version_numbers(spark, root), default=0)
        if not number:
            return Version()
    state = json.loads(fs.read_text(spark, _file(root, number)))
    writes = tuple(Write(w["folder"], tuple(w["parts"]), w["whole"]) for w in state["writes"])
    return Version(number, writes, state["notes"])


def read(spark: SparkSession, root: str, schema: T.StructType, number: int | None = None) -> DataFrame:
    """The rows of a version. Later writes don't change what the frame reads."""
    paths = []
    for write in load(spark, root, number).writes:
        folder = f"{root}/data/{write.folder}"
        paths += [folder] if write.whole else [f"{folder}/{part}" for part in write.parts]
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths)
            .select(*schema.names))


def _switch(spark: SparkSession, root: str, version: Version) -> Version:
    """Make a version the newest one, in one step."""
    text = json.dumps({"writes": [vars(w) for w in version.writes], "notes": version.notes})
    waiting = f"{root}/_versions/_{uuid.uuid4().hex}"
    fs.write_text(spark, waiting, text)
    if not fs.rename_new(spark, waiting, _file(root, version.number)):
        raise RuntimeError(f"another writer has published version {version.number} of {root}")
    return version


def _stored(df: DataFrame, root: str, partition_by: Sequence[str], as_dealt: bool = False) -> Write:
    """Write rows into a new folder, each partition as a few well-sized files.

    ``as_dealt`` leaves rows in their tasks, for frames that have each partition in a few already.
    """
    folder = f"write=w{uuid.uuid4().hex}"
    path = f"{root}/data/{folder}"
    if partition_by:
        (df if as_dealt else df.hint("rebalance", *partition_by)).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return Write(folder, tuple(fs.partitions(df.sparkSession, path, len(partition_by))))


def _without(writes: Iterable[Write], parts: set[str]) -> list[Write]:
    left = [replace(w, parts=tuple(p for p in w.parts if p not in parts),
                    whole=w.whole and parts.isdisjoint(w.parts)) for w in writes]
    return [w for w in left if w.parts]


def _publish(df: DataFrame, root: str, kept: Sequence[Write], new: Write, before: Version,
             notes: dict | None) -> Version:
    writes = (*kept, new) if new.parts else tuple(kept)
    return _switch(df.sparkSession, root, Version(before.number + 1, writes,
                                                  before.notes if notes is None else notes))


def replace_table(df: DataFrame, root: str, partition_by: Sequence[str] = (),
                  notes: dict | None = None) -> Version:
    """Put ``df`` in the place of all rows."""
    before = load(df.sparkSession, root)
    return _publish(df, root, (), _stored(df, root, partition_by), before, notes)


def replace_parts(df: DataFrame, root: str, partition_by: Sequence[str], emptied: Iterable[str] = (),
                  notes: dict | None = None, as_dealt: bool = False) -> Version:
    """Replace the partitions that rows of ``df`` fall in, and drop the ``emptied`` ones.

    Files of other partitions stay as they are.
    """
    before = load(df.sparkSession, root)
    new = _stored(df, root, partition_by, as_dealt)
    return _publish(df, root, _without(before.writes, {*new.parts, *emptied}), new, before, notes)


def append(df: DataFrame, root: str, partition_by: Sequence[str] = (),
           describe: Callable[[dict, DataFrame], dict] | None = None) -> Version:
    """Add rows. Readers see all of them or none.

    ``describe`` makes the new notes from the earlier ones and the rows as stored.
    """
    spark = df.sparkSession
    before, new = load(spark, root), _stored(df, root, partition_by)
    notes = before.notes
    if describe and new.parts:
        notes = describe(notes, spark.read.schema(df.schema).parquet(f"{root}/data/{new.folder}"))
    return _publish(df, root, before.writes, new, before, notes)


def set_notes(spark: SparkSession, root: str, notes: dict) -> Version:
    """Publish the same rows with other notes."""
    now = load(spark, root)
    return _switch(spark, root, replace(now, number=now.number + 1, notes=notes))


def go_to(spark: SparkSession, root: str, number: int) -> Version:
    """Publish an earlier (or later) version's rows again as the newest version."""
    newest = max(version_numbers(spark, root))
    return _switch(spark, root, replace(load(spark, root, number), number=newest + 1))


def unused_folders(spark: SparkSession, root: str, versions: int = 10) -> list[str]:
    """Folders that the last ``versions`` versions don't need, for whoever frees the space.

    Folders of stopped writes are among them, and that of a write under way: call it between jobs.
    """
    used = {w.folder for n in version_numbers(spark, root)[-versions:] for w in load(spark, root, n).writes}
    return [f for f in fs.list_dirs(spark, f"{root}/data") if f.rsplit("/", 1)[-1] not in used]
