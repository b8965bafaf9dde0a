"""Dashboard queries, computed for all search types and all dogs at once."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scentboard.jobs import publishing
from scentboard.jobs.dashboard import open_data_set_dashboard, refresh_dashboard
from scentboard.operators import distributions, dog_reports, overview, rankings
from scentboard.operators.selection import Selection, filter_by_selections
from scentboard.plans.work_folder import create_data_folder
from scentboard.schemas import SEARCH_COLUMNS
from scentboard.sources.inputs import read_searches, read_table
from scentboard.sources.result_files import is_result_file
from scentboard.sources.scratch import materialize_tidily, new_work_folder
from scentboard.vocabulary import ALL_ELEMENTS, TOTAL, UNKNOWN_JUDGE, UNREGISTERED_DOG

ALL_TOTALS = Selection(TOTAL)
SAVED_SELECTIONS = (
    ALL_TOTALS,
    Selection("Inomhus", typ=ALL_ELEMENTS, klass="NW1", hundras="Blandras"),
    Selection("Behållare", domare=UNKNOWN_JUDGE),
)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the metrics for every panel from the result files, with all totals selected."""
    folder = create_data_folder(spark, tables_dir)
    return refresh_dashboard(
        folder, new_work_folder(spark, "searches"), ALL_TOTALS
    ).numbers()


def open_named_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return status and panel metrics for the snapshot, sample, latest and missing datasets."""
    folder = create_data_folder(spark, tables_dir)
    records = read_table(spark, tables_dir, "competitions")
    latest_file = (
        folder.result_files()
        .filter(is_result_file())
        .agg(F.max("file_name"))
        .first()[0]
    )
    names = {
        "snapshot": publishing.export_snapshot(records, folder).name,
        "sample": publishing.export_sample(records, folder).name,
        "latest": latest_file or "",
        "absent": f"absent-{uuid.uuid4()}",
    }

    def compute_metrics(label: str) -> DataFrame:
        dataset, view = open_data_set_dashboard(
            folder, names[label], ALL_TOTALS, UNREGISTERED_DOG
        )
        status = spark.range(1, numPartitions=1).select(
            lit("status").alias("panel"),
            lit(dataset.status).alias("label"),
            lit(dataset.record_count).cast("bigint").alias("n"),
            lit(None).cast("double").alias("mean"),
        )
        metrics = status.union(view.numbers()) if view else status
        return metrics.select(lit(label).alias("dataset"), "*")

    # The datasets are independent, so their many small Spark jobs can run concurrently.
    with ThreadPoolExecutor(len(names)) as pool:
        materialize = partial(materialize_tidily, spark, "panels")
        futures = [
            pool.submit(
                copy_context().run, materialize, partial(compute_metrics, label)
            )
            for label in names
        ]
    return reduce(DataFrame.union, [future.result() for future in futures])


def overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count searches and distinct dogs, handlers, breeds, locations and organisers."""
    return overview.overview_counts(read_searches(spark, tables_dir))


def approx_overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the overview counts per search type and class, and overall."""
    return overview.estimate_overview_counts(read_searches(spark, tables_dir))


def filter_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the choices for the five sidebar filters, in order of first appearance."""
    return overview.filter_choices(read_searches(spark, tables_dir))


def dog_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the dogs available when all totals are selected, in order of first appearance."""
    return overview.get_dog_choices(
        read_searches(spark, tables_dir).filter(ALL_TOTALS.matches())
    )


def filtered_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the searches that match each saved sidebar selection."""
    searches = read_searches(spark, tables_dir).select("search_id", *SEARCH_COLUMNS)
    return filter_by_selections(searches, SAVED_SELECTIONS)


def selection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the search count and mean points for every possible sidebar selection."""
    return overview.compute_selection_totals(read_searches(spark, tables_dir))


def points_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of points with about ten bins, per search type."""
    return distributions.compute_histogram(read_searches(spark, tables_dir), "poang")


def faults_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of faults with about ten bins, per search type."""
    return distributions.compute_histogram(read_searches(spark, tables_dir), "fel")


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distribution of search times over five fixed buckets, per search type."""
    return distributions.time_buckets(read_searches(spark, tables_dir))


def points_by_time_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean points in ten equal-width search time bins, per search type."""
    return distributions.points_by_time_bin(read_searches(spark, tables_dir))


def placement_by_start_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean final placement by start position bin, per search type."""
    return distributions.placement_by_start_bin(read_searches(spark, tables_dir))


def top_dogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten dogs by mean total points, among those with at least ten scored starts."""
    totals = read_searches(spark, tables_dir).filter(ALL_TOTALS.matches())
    return rankings.top_dogs(totals).drop("typ_av_sok")


def top_dogs_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten dogs for each selection of search type, competition type and class."""
    return rankings.top_dogs_per_selection(read_searches(spark, tables_dir))


def dog_points_by_search_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a report for every dog with a total in an all-elements competition."""
    selection = Selection(TOTAL, typ=ALL_ELEMENTS)
    return dog_reports.build_reports_for_selection(
        read_searches(spark, tables_dir), selection
    )


def dog_recent_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most recent searches for each dog."""
    return dog_reports.recent_searches(read_searches(spark, tables_dir))


def dog_fixed_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each dog's mean indoor, vehicle and container points, including empty categories."""
    return dog_reports.build_fixed_category_report(read_searches(spark, tables_dir))
