"""Test k-d tree sharding against a recursive reference implementation in pure Python."""

import math
import random
import zlib
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_distinct

from scentboard.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.comparison import assert_rows, collect_sorted_rows

POINTS_SCHEMA = "doc_id long, text string, x double, y long"


def reference_leaves(rows, extents, target):
    sizes = {row: len(row[1]) + 1 for row in rows}
    if sum(sizes.values()) <= target or len(rows) == 1:
        return [sorted(rows)]
    widths = {axis: spread(rows, axis) / extent for axis, extent in extents.items()}
    axis = max(widths, key=widths.get)
    rows = sorted(rows, key=lambda row: (row[axis], *row[2:], row[0]))
    end_offsets = list(accumulate(sizes[row] for row in rows))
    split_index = sum(
        end - sizes[row] / 2 <= end_offsets[-1] / 2
        for row, end in zip(rows, end_offsets)
    )
    return reference_leaves(rows[:split_index], extents, target) + reference_leaves(
        rows[split_index:], extents, target
    )


def spread(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def test_shards_match_reference_kd_tree_leaves(spark, like_a_cluster):
    rng = random.Random(6)
    rows = [
        (n, "t" * rng.randrange(40), rng.random(), rng.randrange(900))
        for n in range(200)
    ]
    rows += [(n, "hot", 0.5, 7) for n in range(200, 300)] + [(300, "t" * 1500, 0.0, 0)]
    leaves = reference_leaves(
        rows, {axis: spread(rows, axis) for axis in (2, 3)}, target=1510
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text.encode()), shard, slot)
        for shard, leaf in enumerate(leaves)
        for slot, (doc_id, text, *_) in enumerate(leaf)
    ]
    assert len(leaves) not in (2, 4, 8)
    manifest = plan_shards(table(spark, rows, POINTS_SCHEMA), ["x", "y"], 1510)
    assert_rows(manifest.drop("row_hash"), expected)


def test_edge_case_rows_are_assigned_unique_slots_and_written(spark, tmp_path):
    edge_cases = [
        (None, None, None, None, None),
        (1, "", math.nan, "", date(2020, 1, 1)),
    ]
    edge_cases += [
        (2, "é", math.inf, "sv", date(2024, 1, 1)),
        (3, "x" * 2_000_000, 1.0, "en", None),
    ]
    schema = "doc_id long, text string, x double, lang string, day date"
    docs = with_conflicting_columns(
        table(spark, edge_cases * 4, schema), "size", "shard"
    )
    manifest = plan_shards(docs, ["x", "lang", "day"], 0, max_depth=1)
    assignments = manifest.collect()
    assert Counter(row.size for row in assignments) == {1: 8, 3: 4, 2_000_001: 4}
    assert Counter(row.shard for row in assignments if row.doc_id == 3) == {0: 2, 1: 2}
    assert {row.text_crc32 for row in assignments if row.size == 1} == {0}
    for shard in (0, 1):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))

    write_shards(docs, manifest, f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 2
    written = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard", "slot")
    assert_rows(written, [(row.doc_id, row.shard, row.slot) for row in assignments])


def test_preserves_metadata_of_rows_with_duplicate_id_and_text(spark, tmp_path):
    metadata = [
        ("en", "a", {}),
        ("de", "b", {}),
        ("a", None, {}),
        (None, "a", {}),
        ("en", "a", {}),
    ]
    metadata += [("en", "a", {"k": ["x, y"]}), ("en", "a", {"k": ["x", "y"]})]
    schema = "doc_id long, text string, lang string, source string, tags map<string, array<string>>"
    docs = table(spark, [(None, "same", *fields) for fields in metadata], schema)
    manifest = plan_shards(docs, ["lang"], 20)
    written = spark.read.parquet(write_shards(docs, manifest, f"{tmp_path}/shards"))
    assert_rows(written.drop("shard", "slot"), collect_sorted_rows(docs))
    with pytest.raises(PySparkException, match="planned for other rows"):
        write_shards(docs.drop("tags"), manifest, f"{tmp_path}/others")


def test_empty_input_writes_success_marker_and_no_shards(spark, tmp_path):
    manifest = plan_shards(table(spark, [], POINTS_SCHEMA), ["x"], 100)
    write_shards(table(spark, [], POINTS_SCHEMA), manifest, f"{tmp_path}/shards")
    assert (manifest.collect(), list(tmp_path.glob("shards/shard=*"))) == ([], [])
    assert (tmp_path / "shards/_SUCCESS").exists()


def test_categorical_dimension_width_is_its_cardinality(spark):
    # The first split leaves each side with half the languages and all sources, regardless of hash.
    rows = [(n, "text", f"lang {n // 8}", f"source {n % 8}") for n in range(64)]
    docs = table(spark, rows, "doc_id long, text string, lang string, source string")
    shards = (
        plan_shards(docs, ["lang", "source"], 20).join(docs, "doc_id").groupBy("shard")
    )
    distinct_counts = shards.agg(count_distinct("lang"), count_distinct("source"))
    assert_rows(distinct_counts, [(shard, 2, 2) for shard in range(16)])
