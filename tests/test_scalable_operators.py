"""Test operators that avoid skewed windows and all-pairs joins against brute-force results."""

import random
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scentboard.operators import dog_reports, meetings, performance, picking, quality
from scentboard.operators.components import with_connected_component
from scentboard.operators.one_edit import find_one_edit_pairs
from scentboard.operators.ordered import with_previous_value, with_running_total
from scentboard.operators.skew import skew_safe_join
from scentboard.plans.catalog import load_sql
from scentboard.sources.inputs import read_searches, read_table
from tests.support import rows
from tests.support.comparison import (
    assert_equals_sql,
    assert_rows,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.support.shuffles import get_shuffles


@pytest.fixture
def tiny_slices(configure, like_a_cluster):
    configure({"spark.sql.shuffle.partitions": "40"})


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("value"))
    joined_df = skew_safe_join(
        df, df.groupBy("key").count().filter("key < 400"), "key", how=how
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
    )


@pytest.mark.parametrize("kinds", [("int", "bigint"), ("double", "smallint")])
def test_skew_safe_join_matches_keys_of_different_types(spark, kinds):
    left_df, right_df = (
        spark.range(3).select(col("id").cast(key_type)) for key_type in kinds
    )
    assert skew_safe_join(left_df, right_df, "id").count() == 3


@pytest.mark.parametrize("batch_words", [picking.BATCH_WORDS, 300])
@pytest.mark.parametrize("is_stored", [True, False])
def test_pick_returns_exactly_the_selected_rows(
    spark, tmp_path, monkeypatch, is_stored, batch_words
):
    monkeypatch.setattr(picking, "BATCH_WORDS", batch_words)
    df = spark.range(-1_500_000, 1_500_000, 50, numPartitions=6)
    if is_stored:
        df.write.parquet(f"{tmp_path}/table")
        df = spark.read.parquet(f"{tmp_path}/table")
    indexed_df = picking.with_row_positions(df.filter("id % 3 <> 0"), "id")
    expected = [(n,) for n in range(-1_500_000, 1_500_000, 50) if n % 3 and n % 7 == 0]
    assert_rows(picking.pick(indexed_df, indexed_df.filter("id % 7 = 0")), expected)
    assert picking.pick(indexed_df, indexed_df.filter("id = 1")).isEmpty()


def test_pick_skips_files_without_selected_rows(spark, tmp_path):
    spark.range(100, numPartitions=4).write.parquet(f"{tmp_path}/table")
    indexed_df = picking.with_row_positions(
        spark.read.parquet(f"{tmp_path}/table"), "id"
    )
    selected_df = picking.pick(indexed_df, indexed_df.filter("id IN (3, 9)"))
    # Zero out the other files so that any attempt to read them fails.
    for part_file in sorted(tmp_path.glob("table/*.parquet"))[1:]:
        part_file.write_bytes(bytes(part_file.stat().st_size))
    assert_rows(selected_df, [(3,), (9,)])


def test_previous_values_carry_across_partitions(spark, tiny_slices):
    values = [
        (key, n, n * n) for key, size in [("a", 1), ("hot", 90)] for n in range(size)
    ]
    df = spark.createDataFrame(values, "key string, position int, square int")
    result_df = with_previous_value(df, ["key"], ["position"], "square", "before")
    assert_rows(
        result_df,
        [(key, n, n * n, (n - 1) ** 2 if n else None) for key, n, _ in values],
    )


def test_running_totals_carry_across_partitions(spark, tiny_slices):
    amounts = {"a": [1], "hot": list(range(100)), "z": [5, 0, 7]}
    values = [
        (key, *item) for key, group in amounts.items() for item in enumerate(group)
    ]
    totals = [total for group in amounts.values() for total in accumulate(group)]
    df = spark.createDataFrame(values, "key string, position int, amount int")
    result_df = with_running_total(df, ["key"], ["position"], "amount", "total")
    assert_rows(result_df, [(*row, total) for row, total in zip(values, totals)])


def test_form_trend_handles_partitions_smaller_than_window(
    spark, tmp_path, tiny_slices
):
    rng = random.Random(2)
    dogs = ["A", *["Hot"] * 60, *["Z"] * 7]
    searches = [
        rows.search(stamtavlenamn=dog, poang=rng.randrange(100)) for dog in dogs
    ]
    tables_dir = rows.write_tables(tmp_path, participants=searches)
    trend_df = dog_reports.compute_form_trend(read_searches(spark, tables_dir))
    assert_equals_sql(trend_df, load_sql("dog_form_trend"), tables_dir)


def test_exact_median(spark, tiny_slices):
    groups = {
        "one": [3],
        "even": [1, 2, 4, 9],
        "tied": [1, 1, 1, 8],
        "split": [1, 1, 5, 5],
    }
    values = [(key, float(x)) for key, group in groups.items() for x in group] + [
        ("one", None)
    ]
    df = spark.createDataFrame(values, "key string, x double")
    expected = [("one", 3.0), ("even", 3.0), ("tied", 1.0), ("split", 3.0)]
    assert_rows(performance.compute_exact_median(df, ["key"], "x"), expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = list(range(1000))
    random.Random(1).shuffle(chain)
    star = [(1000, leaf) for leaf in range(1000, 1500)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *star], "a long, b long"
    )
    labelled_df = with_connected_component(spark.range(1502), "id", edges_df)
    components_df = labelled_df.groupBy("component").agg(
        F.min("id"), F.max("id"), count("*")
    )
    expected = [(0, 999, 1000), (1000, 1499, 500), (1500, 1500, 1), (1501, 1501, 1)]
    assert_rows(components_df.drop("component"), expected)


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_one_edit_pairs_match_brute_force_for_all_short_strings(spark):
    texts = [
        "".join(word)
        for size in range(4)
        for word in product("aå\U0001f415", repeat=size)
    ]
    values = [("all", text) for text in texts] + [("other", "aa"), ("other", "b")]
    df = spark.createDataFrame(values, "scope string, text string")
    pairs_df = find_one_edit_pairs(df, "text", within=["scope"]).select(
        "a.scope", "a.text", "b.text"
    )
    expected_pairs = [
        pair for pair in combinations(sorted(texts), 2) if edit_distance(*pair) == 1
    ]
    assert_rows(
        pairs_df.toDF("scope", "a", "b"), [("all", *pair) for pair in expected_pairs]
    )


def test_spanning_pair_count_is_linear_in_input_size(spark):
    df = spark.createDataFrame(
        [(f"Rex {chr(0x4E00 + n)}",) for n in range(3000)], "text string"
    )
    assert find_one_edit_pairs(df, "text", spanning=True).count() == 2999


def test_one_edit_pairs_handle_very_long_strings(spark):
    long_text = "".join(random.Random(0).choices("abå", k=100_000)) + "z" * 100_000
    texts = [long_text, long_text + "z", "x" + long_text[1:], "yy" + long_text]
    df = spark.createDataFrame(list(zip(texts, range(4))), "text string, number int")
    pairs_df = find_one_edit_pairs(df, "text").select(
        array_sort(array("a.number", "b.number"))
    )
    assert_rows(pairs_df, [([0, 1],), ([0, 2],)])


def to_total_searches(starts_df):
    return starts_df.selectExpr(
        "comp_id",
        "'total' AS typ_av_sok",
        "string(id) AS stamtavlenamn",
        "id AS placering",
    )


@pytest.mark.parametrize("side", [30, 120])
def test_head_to_head_avoids_all_pairs_in_grid_without_repeat_meetings(
    spark, monkeypatch, side
):
    pair_counts, original_pairs = [], meetings._pairs

    def spy_pairs(*args):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    monkeypatch.setattr(meetings, "_pairs", spy_pairs)
    row_and_column = array(floor(col("id") / side), side + col("id") % side)
    grid_df = spark.range(side * side).withColumn("comp_id", explode(row_and_column))
    assert meetings.head_to_head(to_total_searches(grid_df)).isEmpty()
    assert sum(pair_counts) == side * side


def test_head_to_head_handles_dog_entered_in_every_competition(spark):
    opponent_id = least(col("comp_id"), lit(99_998))
    competitions_df = spark.range(1, 100_000).toDF("comp_id")
    starts_df = competitions_df.withColumn("id", explode(array(lit(0), opponent_id)))
    assert_rows(
        meetings.head_to_head(to_total_searches(starts_df)),
        [("0", "99998", 2, 2, 0, 0)],
    )


@pytest.mark.parametrize(
    "sizes", [[40, 25, 25, 10, 10, 3, 2, 1], [45] * 5 + [7, 4] * 30]
)
def test_head_to_head_matches_sql_with_small_tiles(spark, tmp_path, sizes):
    rng = random.Random(3)
    searches = [
        rows.search(
            comp_id=comp_id, stamtavlenamn=f"Dog {dog}", placering=rng.randrange(6)
        )
        for comp_id, size in enumerate(sizes)
        for dog in rng.sample(range(50), size)
    ]
    tables_dir = rows.write_tables(tmp_path, participants=searches)
    result_df = meetings.head_to_head(read_searches(spark, tables_dir), dogs_per_tile=4)
    assert_equals_sql(result_df, load_sql("head_to_head"), tables_dir)


def test_candidate_meetings_scale_task_count_and_bound_task_size(spark, monkeypatch):
    monkeypatch.setattr(meetings, "PAIRS_PER_TASK", 400)
    entries_df = spark.range(60).withColumn("comp_id", explode(lit([1, 2, 3])))
    _, starts_df = meetings.index_starts(to_total_searches(entries_df))
    candidates_df = meetings.generate_candidate_meetings(starts_df)
    sizes = [
        row["count"]
        for row in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3 * 60 * 59 // 2 and max(sizes) <= 400
    assert (
        min(
            tasks
            for columns, tasks in get_shuffles(candidates_df)
            if "circle" in columns
        )
        >= 27
    )


def test_head_to_head_avoids_all_pairs_in_large_competition(spark):
    large_df = spark.range(300_000).selectExpr("1L AS comp_id", "id")
    small_df = spark.range(2).selectExpr("2L AS comp_id", "id")
    assert_rows(
        meetings.head_to_head(to_total_searches(large_df.union(small_df))),
        [("0", "1", 2, 2, 0, 0)],
    )


def test_placement_conflicts_match_sql_for_large_unsorted_result_set(spark, tmp_path):
    rng = random.Random(4)
    entries = [
        {
            "placement": rng.choice((rng.randrange(70), rng.randrange(2**40))),
            "points": rng.randrange(4),
            "faults": rng.randrange(2),
            "time_text": f"0:0{rng.randrange(3)}",
        }
        for _ in range(500)
    ]
    record = rows.stored(rows.record("u", rows.result_set("total", *entries)))
    tables_dir = rows.write_tables(tmp_path, competitions=[record])
    conflicts_df = quality.find_placement_conflicts(
        read_table(spark, tables_dir, "competitions")
    )
    assert_equals_sql(conflicts_df, load_sql("placement_audit"), tables_dir)


def test_placement_conflicts_match_sql_for_all_small_result_sets(spark, tmp_path):
    variants = [
        {"placement": placement, "points": points, "faults": 0, "time_text": "9"}
        for placement, points in product(range(3), range(2))
    ]
    result_sets = [
        rows.result_set("total", *entries)
        for n in range(5)
        for entries in product(variants, repeat=n)
    ]
    tables_dir = rows.write_tables(
        tmp_path, competitions=[rows.stored(rows.record("u", *result_sets))]
    )
    conflicts_df = quality.find_placement_conflicts(
        read_table(spark, tables_dir, "competitions")
    )
    assert_equals_sql(conflicts_df, load_sql("placement_audit"), tables_dir)


def test_start_position_effect_has_zero_error_for_perfect_linear_fit(spark):
    linear = [
        rows.search(start_position=x, poang=3 * x) for x in (1, 2, 4, 7, 11, 11, 29)
    ]
    constant = [
        rows.search(klass="NW2", start_position=x, poang=5) for x in range(1, 9)
    ]
    fit_df = performance.compute_start_position_effect(
        rows.make_dataframe(spark, "participants", linear + constant)
    )
    assert collect_sorted_rows(fit_df) == [
        ("NW1", "total", 7, 0.0, pytest.approx(3.0), 0.0)
    ]
