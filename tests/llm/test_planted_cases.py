"""Test built-in queries against brute force on synthetic tables with known cases and nulls."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import zstandard

from scentboard.llm import queries, statements
from scentboard.llm.bpe import PRETOKENIZE_PATTERN
from scentboard.llm.quality import COMPRESSION_LEVEL
from scentboard.llm.token_counts import Tokenizer
from tests.llm.corpus import DOCS_SCHEMA, junk, prose, table
from tests.llm.graphs import label_connected_components
from tests.llm.test_decontamination import reference_greedy_tiling
from tests.llm.test_queries import run_sql
from tests.llm.test_simhash import close_pairs, plain_fingerprint
from tests.support.comparison import assert_rows, collect_sorted_rows

ITEM = prose("item", 12).split()
PASSAGE = prose("passage", 55)
TEXTS = [
    *(prose(n, 120) for n in range(70)),
    *(f"{prose(n % 2, 400)} {prose(-n, n)}" for n in range(6)),
    *(f"{prose(-n, 40)} {PASSAGE}" for n in (7, 8)),
    f"{prose('reordered', 60)} {' '.join(ITEM[6:] + ITEM[:6])}",
    f"{prose('too little', 60)} {' '.join(ITEM[:5])}",
    *[prose(0, 120)] * 3,
    *(junk(n, 120) for n in range(30)),
    None,
    "",
]
DOCUMENTS = [
    (
        n,
        text,
        None if n % 9 == 0 else "xx",
        [None, "a", "b"][n % 3],
        text and len(text) or None,
    )
    for n, text in enumerate(TEXTS)
]
HTML = [
    None,
    "",
    "short",
    "short",
    *[f"<p>{prose('page', 40)}</p>"] * 3,
    "é" * 50,
    "é" * 50,
]
URLS = [
    None,
    "no scheme",
    "http://A.NET/",
    "http://example.net/en/x",
    "http://x.example.net/e",
]
URLS += [
    "http://example.com/de/?q",
    "http://example.com/de",
    "http://a.org/fr/#",
    "http://net",
]
# Adjacent vectors have cosine similarities just above and just below 0.98.
ANGLES = np.cumsum([0, 0.2003, 0.2003, 0.2004, 0, 1]).tolist()
VECTORS = [
    ([math.cos(angle), math.sin(angle)], label)
    for angle in ANGLES
    for label in (1, None)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def write_corpus(spark, folder, label_fn):
    tables = {
        "documents": (
            DOCUMENTS,
            f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
        ),
        "labels": (
            [(n, int(label_fn(n))) for n in range(len(TEXTS))],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, " ".join(ITEM)), (2, None)], "item_id long, text string"),
        "pages": (zip(range(9), URLS, HTML), "page_id long, url string, html string"),
        "embeddings": (
            [(n, *row) for n, row in enumerate([*VECTORS, (None, 1), ([0.0, 0.0], 1)])],
            "vec_id long, embedding array<float>, label int",
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(table(spark, rows, schema).toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), lambda n: n < 83)


@pytest.mark.parametrize(
    ("query", "sql", "planted", "count"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL, "verdict = 'block'", 3),
        (
            queries.archived_pages,
            statements.ARCHIVED_PAGES_SQL,
            "record_type = 'revisit'",
            3,
        ),
        (
            queries.embedding_duplicates,
            statements.EMBEDDING_DUPLICATES_SQL,
            "NOT kept",
            3,
        ),
        (
            queries.repeated_passages,
            statements.REPEATED_PASSAGES_SQL,
            "n_removed = 55",
            2,
        ),
        (
            queries.diverging_sources,
            statements.DIVERGING_SOURCES_SQL,
            "part = 'pair' AND value > 0",
            6,
        ),
    ],
    ids=["urls", "archives", "embeddings", "passages", "divergence"],
)
def test_query_matches_sql_and_detects_known_cases(
    spark, folder, query, sql, planted, count
):
    result = query(spark, folder)
    assert_rows(result, run_sql(sql, folder))
    assert result.filter(planted).count() == count


def test_simhash_fingerprints_and_groups_match_brute_force(spark, folder):
    fingerprints = list(map(plain_fingerprint, TEXTS))
    component_ids = label_connected_components(len(TEXTS), close_pairs(fingerprints))
    assert len(set(component_ids)) < len(set(fingerprints))
    expected = [
        (n, f"{value % 2**64:016x}", component_ids[n])
        for n, value in enumerate(fingerprints)
    ]
    assert_rows(queries.simhash_duplicates(spark, folder), expected)


def test_contamination_matches_reference_greedy_tiling(spark, folder):
    coverage = [
        sum(tile[2] for tile in reference_greedy_tiling(ITEM, (t or "").split(), 4))
        / 12
        for t in TEXTS
    ]
    assert sorted(coverage)[-2:] == [5 / 12, 1]
    verdicts = [
        (True, 1, ratio) if ratio >= 0.5 else (False, None, None) for ratio in coverage
    ]
    expected = [(n, *verdict) for n, verdict in enumerate(verdicts)]
    assert_rows(queries.benchmark_contamination(spark, folder), expected)


def test_assigns_every_document_a_slot_in_one_of_eight_balanced_shards(spark, folder):
    manifest = queries.document_shards(spark, folder)
    contents = [(t or "").encode() for t in TEXTS]
    expected = [(n, len(data) + 1, zlib.crc32(data)) for n, data in enumerate(contents)]
    assert_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assignments = manifest.collect()
    sizes = [size for _, size, _ in expected]
    for shard in range(8):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(sizes)


def test_updated_token_totals_match_direct_count(spark, folder):
    expected = Counter()
    for name in queries.TOKENIZER_FILES:
        tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
        encoding = tiktoken.Encoding(
            name,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        )
        for _, text, lang, source, _ in DOCUMENTS:
            counts = (
                1,
                len((text or "").encode()),
                len(encoding.encode_ordinary(text or "")),
            )
            expected[source, lang, tokenizer.version] += np.array(counts)
    totals = [(*group, *sums.tolist()) for group, sums in expected.items()]
    assert_rows(queries.token_totals(spark, folder), totals)


def test_scores_match_compression_formula_without_label_leakage(
    spark, folder, tmp_path
):
    def compressed_size(data, dictionary):
        options = {"write_content_size": False, "write_dict_id": False}
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, **options).compress(
                data
            )
        )

    def score(data):
        bad_size = compressed_size(data, model.bad_dictionary)
        good_size = compressed_size(data, model.good_dictionary)
        margin = (bad_size - good_size) / (bad_size + good_size)
        ratio = max(2 * len(data) / (bad_size + good_size), 1)
        logit = (
            model.slope * margin
            + model.redundancy_shift * math.log(ratio)
            + model.intercept
        )
        return 1 / (1 + math.exp(-logit)) if data else 0.0

    model = queries.fit_corpus_quality_model(spark, folder)
    scores = [score((text or "").encode()) for text in TEXTS]
    result = queries.quality_scores(spark, folder)
    assert_rows(
        result,
        [(n, is_held_out(n), value, int(n < 83)) for n, value in enumerate(scores)],
    )
    flipped_labels_dir = write_corpus(
        spark, tmp_path, lambda n: (n < 83) != is_held_out(n)
    )
    assert_rows(
        queries.quality_scores(spark, flipped_labels_dir), collect_sorted_rows(result)
    )
