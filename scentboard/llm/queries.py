"""Report queries that run the operators on a directory of corpus tables, omitting the raw text."""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    lower,
    lpad,
    nvl,
    posexplode,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from scentboard.functions.arrays import array_literal
from scentboard.llm import archive_reader, bpe
from scentboard.llm.archive_writer import write_packages
from scentboard.llm.decontamination import with_contamination
from scentboard.llm.embedding_dedup import embedding_groups
from scentboard.llm.quality import QualityModel, fit_quality_model, with_quality_score
from scentboard.llm.secret_scan import PATTERNS, with_secrets
from scentboard.llm.sharding import document_size, plan_shards
from scentboard.llm.simhash import find_near_duplicate_groups
from scentboard.llm.source_divergence import source_divergence
from scentboard.llm.substring_dedup import remove_repeated_passages
from scentboard.llm.token_counts import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    estimate_tokens,
    inserted,
    build_update_deltas,
)
from scentboard.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rules_df,
)
from scentboard.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from scentboard.sources.inputs import repartition_if_small, table_path
from scentboard.sources.scratch import materialize, new_work_folder

SHARD_DEPTH = 3
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
WHITENED_COMPONENTS = 8
# Embeddings are whitened in fixed point: integer units of 1/1024, offset by this origin.
FIXED_POINT_STEPS = 1024
FIXED_POINT_ORIGIN = 100_000


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(tables_dir, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def is_held_out() -> Column:
    """Return whether a document is in the one-third split held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_corpus_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, tables_dir, "documents"), labels)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition documents into eight shards of similar byte size using a k-d tree."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    target_bytes = (docs.agg(F.sum(document_size())).first()[0] or 0) >> SHARD_DEPTH
    manifest = plan_shards(docs, SHARD_DIMENSIONS, target_bytes, max_depth=SHARD_DEPTH)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    verdicts_df = apply_url_rules(pages, create_rules_df(spark, URL_RULES))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages and report the records read back with range reads."""
    archive_dir = new_work_folder(spark, "web-archive")
    pages = read_corpus_table(spark, tables_dir, "pages")
    write_packages(pages, archive_dir, datetime.now(timezone.utc))
    records = archive_reader.read_records(
        archive_reader.read_index(spark, archive_dir), payloads=False
    )
    return archive_reader.resolve_revisits(
        materialize(records, "archived-records")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate document, byte and token counts by source, language and tokenizer version.

    Estimates are committed first so that totals are available while the slower exact count runs.
    The exact counts are then applied as updates.
    """
    tokenizers = [
        Tokenizer.from_file(get_tokenizer_path(name)) for name in TOKENIZER_FILES
    ]
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "source", "lang", "text"
    )
    rollup = TokenRollup(spark, new_work_folder(spark, "token-totals"))
    estimates = estimate_tokens(docs, tokenizers)
    rollup.commit(inserted(estimates), "estimate")
    rollup.commit(
        build_update_deltas(
            estimates, count_tokens(repartition_if_small(docs), tokenizers)
        ),
        "count",
    )
    return rollup.totals()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = bpe.load_vocabulary(get_tokenizer_path(VOCABULARY_FILE))
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(repartition_if_small(docs), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's duplicate links and group within its label (cosine >= 0.98)."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return embedding_groups(vectors, min_cosine=0.98, label_column="label")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's word counts and remaining text digest."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    normalized_text = regexp_replace(nvl("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    scored_df = with_quality_score(docs, fit_corpus_quality_model(spark, tables_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag and highest-coverage benchmark item."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    flagged_df = with_contamination(
        docs, read_corpus_table(spark, tables_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "item_id", "coverage")


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each source's distances to same-language sources and top 50 overrepresented terms."""
    return source_divergence(read_corpus_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and digest."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    pattern_kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secrets(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid embedding's top eight whitened components, with overall fit statistics.

    Values are first converted to fixed point; any that overflow are treated as non-finite.
    ``deviation`` is the vector's squared distance from the mean times ``n`` squared, or null on
    64-bit overflow.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        return when(
            F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(FIXED_POINT_ORIGIN))
        )

    raw_df = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = raw_df.select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened_df = whiten(vectors, model)
    deviations_df = whitened_df.select(
        "vec_id", "whitened", _whitening_deviation(model).alias("deviation")
    )
    return deviations_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened_df, model)).alias("identity_error"),
    )


def _whitening_deviation(model: Whitening) -> Column:
    """Compute ``deviation``, subtracting the mean's integer part first to avoid early overflow."""
    mean_parts = [divmod(total, model.count) for total in model.sums] or [(0, 0)]
    quotients, remainders = (
        array_literal(values, "bigint") for values in zip(*mean_parts)
    )

    def center_and_scale(value: Column, index: Column) -> Column:
        scaled = try_multiply(
            try_subtract(value, get(quotients, index)), lit(model.count)
        )
        return try_subtract(scaled, get(remainders, index))

    centered = transform("embedding", center_and_scale)
    zero = lit(0).cast("long")
    return aggregate(centered, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))
