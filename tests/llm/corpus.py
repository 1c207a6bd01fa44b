"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 日本語 🙂 é ́ ΟΔΟΣ İ nbsp line\x00nul\x1cfs",
    "it's  <|endoftext|> 12,5% a▁b\n\n\nend ",
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "a b band block component count draw group ids kept leaf length n_words offset piece place rank rest row row_key "
    "score secrets sequence_id shard spans start"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo bi du fé gö ha ju pe zi".split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).rstrip()


def perturb_text(text: str, seed: int, probability: float) -> str:
    """Replace each word with a random token with the given probability."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.getrandbits(24)}" if rng.random() < probability else word
        for word in text.split(" ")
    )


def table(rows) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` rows with optional ``lang`` and ``source`` values."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write(folder, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_sample_texts(root: str) -> list[tuple[int, str]]:
    arrow_table = pq.read_table(f"{root}/documents.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))
