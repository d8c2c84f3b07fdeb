"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes: A-Z become a-z, other ASCII characters that are no letter or digit become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def tokens(text: str | None) -> list[bytes]:
    """Pieces between ASCII white space with A-Z in lower case, as UTF-8."""
    return text.encode().lower().split() if text else []


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``, which any store that Spark reads may hold."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the folder that all executors share.

    That is the one named by spark.checkpoint.dir. A session without it must run on
    one machine, where a temporary folder serves.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="tidemark-")
    return f"{shared.rstrip('/')}/{job}-{uuid.uuid4().hex}"


#: Rows that Python works on at a time. Batches hold as many whole texts as fit 64 MB, and objects take several times that.
ROWS = 512


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps don't compute it again."""
    path = f"{work_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, in whatever case."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def slices(batch: pa.RecordBatch):
    """The batch in parts of a few rows; an empty one as it is."""
    for first in range(0, max(batch.num_rows, 1), ROWS):
        yield batch.slice(first, ROWS)


def map_batches(
    df: DataFrame, columns: dict[str, str], start: Callable, drop: list[str] | None = None
) -> DataFrame:
    """Add columns that Python computes from whole Arrow batches.

    ``start()`` runs once in each task and returns a function from a batch to one
    list of values for each of ``columns`` (name to SQL type). Batches are cut into slices. An input column named
    like a new one is replaced; those in ``drop`` are only read.
    """
    added = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in columns.items()])
    gone = {n.lower() for n in [*columns, *(drop or [])]}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in gone]
    schema = T.StructType([df.schema.fields[i] for i in kept] + added.fields)
    kinds = [f.type for f in to_arrow_schema(added)]
    names = schema.names

    def run(batches):
        compute = start()
        for whole in batches:
            for batch in slices(whole):
                made = compute(batch)
                new = [v if isinstance(v, pa.Array) else pa.array(v, k) for v, k in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + new, names=names)

    return df.mapInArrow(run, schema)


def join_small(df: DataFrame, small: DataFrame, on: Column, most_rows: int = 100_000, most_bytes: int = 64 << 20) -> DataFrame:
    """Left join of a table that is usually small.

    It is broadcast only if it has at most ``most_rows`` rows, which take at most
    ``most_bytes`` as text; a larger one is joined by shuffling, where adaptive execution
    splits hot keys.
    """
    rows = small.limit(most_rows + 1).select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    count, size = rows.agg(F.count("*"), F.sum("bytes")).first()
    if count <= most_rows and (size or 0) <= most_bytes:
        small = F.broadcast(small)
    return df.join(small, on, "left")


def crc_share(key: Column, parts: int) -> Column:
    """crc32 of the key as text, modulo ``parts``: a split that never depends on the order of rows."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts
