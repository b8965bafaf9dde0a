"""Test the built-in queries on the sample tables."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from scentboard.llm import queries, statements
from tests.support.comparison import assert_rows


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.diverging_sources, statements.DIVERGING_SOURCES_SQL),
    ],
    ids=["urls", "archives", "embeddings", "passages", "divergence"],
)
def test_query_matches_sql(spark, folder, query, sql):
    assert_rows(query(spark, folder), run_sql(sql, folder))


def test_eight_shards_are_balanced_by_byte_size(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    expected = run_sql(
        "SELECT doc_id, strlen(text) + 1 FROM documents ORDER BY 1", folder
    )
    assert sorted((row.doc_id, row.size) for row in rows) == expected
    assert sorted(shard_sizes) == list(range(8))
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )


def test_token_digests_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.VOCABULARY_FILE))
    )
    expected = []
    for doc_id, text, digest in run_sql(
        "SELECT doc_id, text, sha256(text) FROM documents", folder
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        serialized_ids = ",".join(map(str, ids)).encode()
        expected.append(
            (doc_id, len(ids), hashlib.sha256(serialized_ids).hexdigest(), digest)
        )
    assert_rows(queries.encoded_documents(spark, folder), expected)


def test_exact_duplicates_share_fingerprint_and_group(spark, folder):
    groups = {
        row[0]: row[1:] for row in queries.simhash_duplicates(spark, folder).collect()
    }
    assert all(f"{int(value, 16):016x}" == value for value, _ in groups.values())
    for (ids,) in run_sql("SELECT list(doc_id) FROM documents GROUP BY text", folder):
        assert len({groups[doc_id] for doc_id in ids}) == 1


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", folder))
    scored_rows = queries.quality_scores(spark, folder).filter("held_out").collect()
    labeled_rows = [
        (r.score, r.predicted, labels[r.doc_id])
        for r in scored_rows
        if r.doc_id in labels
    ]
    scores, y_pred, y_true = np.array(labeled_rows).T
    assert (y_pred == y_true).mean() > 0.98
    assert y_pred[y_true == 1].mean() > 0.98
    assert abs(scores.mean() - y_true.mean()) < 0.02


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    sql = r"""
        SELECT DISTINCT doc_id FROM documents d JOIN benchmark b
        ON contains(regexp_replace(d.text, '\s+', ' ', 'g'),
                    regexp_replace(b.text, '\s+', ' ', 'g'))
    """
    flagged = queries.benchmark_contamination(spark, folder).filter("contaminated")
    assert_rows(flagged.select("doc_id"), run_sql(sql, folder))
