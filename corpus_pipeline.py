"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage's output is
materialized to shared storage and read back by the next, so losing an executor recomputes at most
part of one stage. Every stage processes long texts without truncation, accepts nulls in any column,
and returns empty output for empty input. All but the last pass extra columns, of any name, through
unchanged.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nvl, size, when

from scentboard.llm import bpe, queries
from scentboard.llm.decontamination import drop_contaminated
from scentboard.llm.quality import drop_low_quality
from scentboard.llm.rows import packed, unpack_row_with_results
from scentboard.llm.simhash import SimHashConfig, drop_near_duplicates
from scentboard.llm.substring_dedup import remove_repeated_passages
from scentboard.session import build_session
from scentboard.sources import filesystem
from scentboard.sources.scratch import (
    discard,
    discarding_intermediates,
    materialize_tidily,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier rates at least as likely good as bad.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, queries.fit_corpus_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group; null ids sort last.

    Null and empty texts form one group. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 words or more, and update ``n_chars`` if present.

    A document is dropped only if all its words are removed, as happens with duplicate rows. Null,
    empty and shorter texts are unchanged.
    """
    packed_df = packed(docs, doc_id=col("doc_id"), text=col("text"))
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    cleaned_df = remove_repeated_passages(packed_df, window_words=35)
    cleaned_df = cleaned_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    if "n_chars" not in docs.columns:
        return unpack_row_with_results(cleaned_df, text=col("text"))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row_with_results(cleaned_df, text=col("text"), n_chars=n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids; ``round_trip`` flags whether they decode to the original.

    Null and empty texts produce no ids. Duplicate rows are each encoded.
    """
    vocabulary = bpe.load_vocabulary(
        queries.get_tokenizer_path(queries.VOCABULARY_FILE)
    )
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == nvl("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. A stage's table is removed once the next is written."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = (
            materialize_tidily(spark, name, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    with discarding_intermediates(spark):
        encoded_df = run(spark, args.tables)
        filesystem.publish(spark, encoded_df.write.format("parquet"), args.output)


if __name__ == "__main__":
    main()
