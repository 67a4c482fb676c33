"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df
from wardpost.llm.tables import SCHEMAS

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "Document _document found copy version fingerprint start ids pool shard key label score rank "
    "features host path rule tree block kind identity a.b"
).split()

Document = tuple[int | None, str | None]


def prose(
    seed: int, words: int, syllables: str = "ba ko ri tu men sal ö ve ny pra el dis"
) -> str:
    """Generate deterministic synthetic text with the given number of words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n"),
    (9003, "One"),
    (9004, "ÄRGER  mit\tÖl\x0bund\xa0Übel 日本語 🙂\r\n"),
    (None, prose(9005, 60)),
    (None, None),
    (9006, prose(9006, 50)),
    (9006, prose(9006, 50)),
    (9007, prose(9007, 40)),
    (9007, prose(9008, 40)),
    (-(2**62), prose(9009, 30)),
    (2**62, prose(9010, 70_000)),
]


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
