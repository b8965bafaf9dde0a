"""Measure how each source's term distribution differs from other sources in the same language.

Identical texts within a language are deduplicated into one row with a copy count per source. That
row is tokenized once and its term counts are weighted by the copy counts, so a text that makes up a
third of the corpus costs no more than any other. Counts are sparse from then on: all terms absent
from a source have the same probability in it, so their contribution to a distance has a closed form.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    sign,
    struct,
    unhex,
    when,
    xxhash64,
)

from scentboard.llm.batches import to_binary_array, flatten_binary_array, ranges, runs
from scentboard.llm.rows import to_utf8_bytes
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize, materialize_tidily

# Probabilities are stored as fixed-point integers with this scale.
FIXED_POINT_SCALE = 1_000_000_000

# Lowercase ASCII letters, keep non-ASCII characters and replace everything else with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
).lower()
# Bytes of text to tokenize at a time.
_SLICE_BYTES = 2 << 20
# Rows a task buffers for partial aggregation, and rows per output batch.
_HELD_ROWS, _BATCH_ROWS = 1 << 20, 1 << 15

_GROUP_COLUMNS = ("lang", "source")
_COUNTS_SCHEMA = """lang string, term binary, documents long,
    sources array<string>, occurrences array<long>"""
_DISTANCES_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for computing and reporting source divergence.

    A language's vocabulary consists of the terms in at least ``min_documents`` of its documents.
    ``smoothing`` is added to every count, and ``top_terms`` terms are reported per source. Each
    task compares two chunks of about ``tile_sources`` sources, over ``terms_per_source`` terms per
    source; these two settings only affect performance.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    tile_sources: int = 256
    terms_per_source: int = 32

    def __post_init__(self):
        if min(self.tile_sources, self.terms_per_source) < 1 or self.smoothing < 0:
            raise ValueError(
                "tiles need a source and a term, and smoothing cannot be negative"
            )


def source_divergence(
    docs: DataFrame,
    settings: DivergenceConfig = DivergenceConfig(),
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Rank the most distant sources and most overrepresented terms per ``lang`` and ``source``.

    Output rows also have ``part``, ``item``, ``value`` and ``rank``. Each source, and each language
    as a whole, assigns each of the V vocabulary terms the probability
    ``1 + FIXED_POINT_SCALE * (count + smoothing) // (total count + smoothing * V)``. Part ``pair``
    lists every other source in the language, with the L1 distance between the two distributions.
    Part ``term`` lists the source's terms that are more probable in it than in the language, with
    the difference. Ranks start at 1 in descending value order, with ties broken by the item's
    bytes. All arithmetic is exact.

    A null text, language or source is treated as ``''``. Sources with no terms are still compared,
    and all distances are 0 for a language with an empty vocabulary. Long texts are not truncated,
    and duplicate rows are all counted. Other columns are ignored, and an empty input produces an
    empty result.
    """
    rows = _select_input_columns(docs, text_column, lang_column, source_column)
    return _compute_divergence(
        _aggregate_term_counts(deduplicate_texts(rows)), rows, settings
    )


def count_terms(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Count the terms in one batch, so divergence can be updated without rereading any text.

    Each row has a ``term``'s ``occurrences`` in a ``lang`` and ``source``; ``documents`` is only
    meaningful when summed across sources. Rare terms are kept, since later batches may make them
    frequent. Each source also gets a row with a null term. Edge cases are handled as in
    ``source_divergence``.
    """
    rows = _select_input_columns(docs, text_column, lang_column, source_column)
    sources = rows.select(*_GROUP_COLUMNS).distinct()
    return _aggregate_term_counts(deduplicate_texts(rows)).unionByName(
        sources, allowMissingColumns=True
    )


def divergence_from_counts(
    counts: DataFrame, settings: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compute ``source_divergence`` across batches from the union of their ``count_terms`` output."""
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    term_counts = (
        counts.dropna(subset="term").groupBy(*_GROUP_COLUMNS, "term").agg(*sums)
    )
    return _compute_divergence(term_counts, counts, settings)


def _select_input_columns(
    docs: DataFrame, text_column: str, lang_column: str, source_column: str
) -> DataFrame:
    return docs.select(
        nvl(col(lang_column).cast("string"), lit("")).alias("lang"),
        nvl(col(source_column).cast("string"), lit("")).alias("source"),
        to_utf8_bytes(text_column).alias("text"),
    )


def _compute_divergence(
    term_counts: DataFrame, rows: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    """Build the divergence report from ``term_counts`` for all sources in ``rows``."""

    def compute() -> DataFrame:
        counts = materialize(
            _filter_by_document_frequency(term_counts, settings), "term-counts"
        )
        groups = materialize(_compute_group_totals(rows, counts), "sources")
        term_probs = skew_safe_join(counts, groups, *_GROUP_COLUMNS).withColumn(
            "p", _smoothed_probability(col("occurrences"), "total", settings)
        )
        pairs = _rank_items(_distances(term_probs, groups, settings), "pair")
        terms = _rank_items(_find_overrepresented_terms(term_probs, settings), "term")
        return pairs.union(terms.filter(col("rank") <= settings.top_terms))

    return materialize_tidily(rows.sparkSession, "divergence", compute)


def deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one row per ``lang`` and ``text``, with the ``copies`` per source in ``sources``.

    Copies are counted using only their digests. The texts are shuffled once, after map-side
    deduplication.
    """
    keyed = rows.withColumn("digest", unhex(sha2("text", 256)))
    key = ["lang", "digest"]
    copies = keyed.groupBy(*key, "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy(*key).agg(
        collect_list(struct("source", "copies")).alias("sources")
    )
    return keyed.drop("source").dropDuplicates(key).join(sources, key).drop("digest")


def _aggregate_term_counts(unique_texts: DataFrame) -> DataFrame:
    """Aggregate each term's ``occurrences`` per source; ``documents`` sums to the language total.

    Each task emits one row per term covering all its sources, and the resulting shuffle is reused
    by ``_filter_by_document_frequency``.
    """
    partial = unique_texts.mapInArrow(_count_terms_in_partition, _COUNTS_SCHEMA)
    by_term = partial.withColumn("term", col("term").cast("string")).repartition(
        "lang", "term"
    )
    rows = by_term.select("*", posexplode_outer("sources").alias("place", "source"))
    return rows.groupBy(*_GROUP_COLUMNS, "term").agg(
        F.sum(get("occurrences", "place")).alias("occurrences"),
        F.sum(when(col("place") == 0, col("documents"))).alias("documents"),
    )


def _count_terms_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        _, bounds = runs(flatten_binary_array(batch["text"])[1][1:] // _SLICE_BYTES)
        for start, end in zip(bounds[:-1], bounds[1:]):
            for counts in _iter_weighted_counts(batch[start:end]):
                buffer.append(counts)
                if sum(map(len, buffer)) > _HELD_ROWS:
                    yield from _group_by_term(pa.concat_tables(buffer))
                    buffer = []
    if buffer:
        yield from _group_by_term(pa.concat_tables(buffer))


def _group_by_term(counts: pa.Table) -> list[pa.RecordBatch]:
    terms = _sum_by_keys(counts, *_GROUP_COLUMNS, "term").group_by(
        ["lang", "term"], use_threads=False
    )
    aggregated = terms.aggregate(
        [("documents", "sum"), ("source", "list"), ("occurrences", "list")]
    )
    return aggregated.to_batches(_BATCH_ROWS)


def _sum_by_keys(counts: pa.Table, *keys: str) -> pa.Table:
    measures = ["occurrences", "documents"]
    sums = counts.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in measures]
    )
    return sums.rename_columns({f"{name}_sum": name for name in measures})


def _iter_weighted_counts(texts: pa.RecordBatch) -> Iterator[pa.Table]:
    """Tokenize the texts once and yield weighted term counts per source in bounded-size tables."""
    data, bounds = flatten_binary_array(texts["text"])
    normalized = to_binary_array(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), bounds
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(normalized)
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    terms = encoded.dictionary
    token_text_ids = tokens.value_parent_indices().to_numpy()
    cells, counts = np.unique(
        token_text_ids * len(terms) + encoded.indices, return_counts=True
    )
    cell_offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * len(terms))

    # Each (text, source) pair gets all of the text's document-term cells, weighted by copy count.
    text_sources = texts["sources"].flatten()
    text_ids = texts["sources"].value_parent_indices()
    langs = texts["lang"].take(text_ids)
    sources = text_sources.field("source")
    group_keys = np.column_stack(
        [column.dictionary_encode().indices for column in (langs, sources)]
    )
    _, first_indices, group_ids = np.unique(
        group_keys, axis=0, return_index=True, return_inverse=True
    )
    representatives = first_indices[group_ids.ravel()]
    copies = text_sources.field("copies").to_numpy()
    starts = cell_offsets[text_ids]
    sizes = np.diff(cell_offsets)[text_ids]

    # A long text shared by many sources expands to many cells, so process the pairs in chunks.
    _, bounds = runs(np.cumsum(sizes) // _HELD_ROWS)
    for chunk in map(slice, bounds[:-1], bounds[1:]):
        indices = ranges(starts[chunk], sizes[chunk])
        weights = np.repeat(copies[chunk], sizes[chunk])
        keys = np.repeat(representatives[chunk], sizes[chunk]) * len(terms) + cells[
            indices
        ] % len(terms)
        weighted = {"occurrences": weights * counts[indices], "documents": weights}
        sums = _sum_by_keys(pa.table(weighted | {"key": keys}), "key")
        pair_ids, term_ids = np.divmod(sums["key"].to_numpy(), len(terms))
        group = {"lang": langs.take(pair_ids), "source": sources.take(pair_ids)}
        measures = {name: sums[name] for name in weighted}
        table = pa.table(group | {"term": terms.take(term_ids)} | measures)
        yield table.filter(pc.not_equal(table["term"], b""))


def _filter_by_document_frequency(
    counts: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    """Keep frequent terms and add their language-wide counts. ``leads`` flags one row per term."""
    # A term has at most one row per source, regardless of its frequency.
    term_window = Window.partitionBy("lang", "term")
    term_stats = {
        "documents": F.sum("documents").over(term_window),
        "lang_occurrences": F.sum("occurrences").over(term_window),
        "leads": col("source") == F.min("source").over(term_window),
    }
    is_frequent = col("documents") >= settings.min_documents
    return counts.withColumns(term_stats).filter(is_frequent).drop("documents")


def _compute_group_totals(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each source's ``total`` and its language's total, vocabulary size and source count."""
    combined = counts.unionByName(
        rows.select(*_GROUP_COLUMNS), allowMissingColumns=True
    )
    totals = combined.groupBy(*_GROUP_COLUMNS).agg(
        nvl(F.sum("occurrences"), lit(0)).alias("total"), count_if("leads").alias("led")
    )
    lang_window = Window.partitionBy("lang")
    return totals.select(
        *_GROUP_COLUMNS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("led").over(lang_window).alias("vocabulary"),
        F.count("*").over(lang_window).alias("sources"),
    )


def _smoothed_probability(
    count: Column, total: str, settings: DivergenceConfig
) -> Column:
    # Use a decimal because scaled counts overflow 64 bits at about nine billion occurrences.
    scaled = (count + settings.smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
    denominator = greatest(col(total) + settings.smoothing * col("vocabulary"), lit(1))
    return call_function("div", scaled, denominator) + 1


def _find_overrepresented_terms(
    term_probs: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    excess = col("p") - _smoothed_probability(
        col("lang_occurrences"), "lang_total", settings
    )
    scored = term_probs.select(
        *_GROUP_COLUMNS, col("term").alias("item"), excess.alias("value")
    )
    return scored.filter(col("value") > 0)


def _distances(
    term_probs: DataFrame, groups: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    """Compute pairwise L1 distances by summing over tiles of two source chunks and one term block.

    Each source also adds a null-term row to every block, holding its probability for absent terms.
    """
    terms_per_block = (
        least("sources", lit(settings.tile_sources)) * settings.terms_per_source
    )
    num_blocks = greatest(ceil(col("vocabulary") / terms_per_block), lit(1))
    num_chunks = ceil(col("sources") / settings.tile_sources)
    present = term_probs.withColumn("block", pmod(xxhash64("term"), num_blocks))
    absent = groups.withColumn("p", _smoothed_probability(lit(0), "total", settings))
    absent = absent.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    rows = present.unionByName(absent, allowMissingColumns=True)
    chunk = pmod(xxhash64("source"), num_chunks)
    other_chunk = col("other")
    tiled = rows.withColumn("other", explode(sequence(lit(0), num_chunks - 1))).select(
        *_GROUP_COLUMNS,
        *("term", "p", "vocabulary", "block"),
        sign(chunk - other_chunk).alias("side"),
        (least(chunk, other_chunk) * num_chunks + greatest(chunk, other_chunk)).alias(
            "chunks"
        ),
    )
    partial = tiled.groupBy("lang", "block", "chunks").applyInArrow(
        _compute_tile_distances, _DISTANCES_SCHEMA
    )
    return partial.groupBy(*_GROUP_COLUMNS, "item").agg(F.sum("value").alias("value"))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distances between a tile's two source chunks.

    Block 0 adds a baseline that treats every term as absent from both sources. Each observed term
    then adds a correction; if both sources contain it, only the lower-indexed one applies it.
    """
    sources = tile.filter(tile["term"].is_null())
    entries = tile.drop_null()
    baselines = sources["p"].to_numpy()
    sides = sources["side"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    cells = (
        terms.indices.to_numpy(),
        pc.index_in(entries["source"], sources["source"]).to_numpy(),
    )
    probs = np.tile(baselines, (len(terms.dictionary), 1))
    has_term = np.zeros(probs.shape, bool)
    probs[cells], has_term[cells] = entries["p"].to_numpy(), True

    baseline_diffs = np.abs(baselines[:, None] - baselines)
    source_ids = np.arange(len(baselines))
    pair_mask = (sides[:, None] == -sides) & (source_ids[:, None] != source_ids)
    corrections = np.zeros_like(baseline_diffs)
    for i in source_ids:
        term_ids = np.flatnonzero(has_term[:, i])
        others = source_ids[pair_mask[i]]
        deltas = (
            np.abs(probs[np.ix_(term_ids, others)] - probs[term_ids, i, None])
            - baseline_diffs[i, others]
        )
        already_counted = has_term[np.ix_(term_ids, others)] & (others < i)
        corrections[i, others] = deltas.sum(axis=0, where=~already_counted)
    distances = corrections + corrections.T
    if tile["block"][0].as_py() == 0:
        distances += tile["vocabulary"][0].as_py() * baseline_diffs
    left, right = np.nonzero(pair_mask)
    pairs = (
        sources.select(_GROUP_COLUMNS)
        .take(left)
        .append_column("item", sources["source"].take(right))
    )
    return pairs.append_column("value", pa.array(distances[pair_mask]))


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
