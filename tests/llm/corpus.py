"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "key_hash",
    "block",
    "node",
    "component",
    "best",
    "id",
    "a.b",
    "a b",
)

_SYLLABLES = "ba ke li mo nu pra ste ti vo wen é ñi ür qua xo zy".split()


def table(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide or need quoting, each with its name as the value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, words: int) -> str:
    """Generate synthetic text; texts from different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(words)
    )


def junk(seed: object, words: int) -> str:
    """Generate synthetic spam from prices, symbols and all-caps phrases."""
    rng = random.Random(str(seed))
    spam_phrases = ["BUY NOW!!!", "$$$", "*** FREE ***", "CLICK >>>"]
    return " ".join(
        f"{rng.choice(spam_phrases)} {rng.randrange(999)}" for _ in range(words // 2)
    )
