"""Build dashboard panel data for any filter selection from the flattened searches table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from scentboard.jobs.data_sets import LOADED, DataSet, open_data_set
from scentboard.jobs.loading import LOAD_ORDER, load_searches, get_searches_table
from scentboard.operators import distributions, dog_reports, overview, rankings
from scentboard.operators.flatten import flatten
from scentboard.operators.selection import Selection
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.scratch import materialize

# The label and mean columns of each panel, used to convert it to long format.
_PANEL_COLUMNS = {
    "overview": ("figure", None),
    "points_histogram": ("bin_start", None),
    "faults_histogram": ("bin_start", None),
    "time_buckets": ("bucket", None),
    "points_by_time_bin": ("bin_no", "avg_points"),
    "placement_by_start_bin": ("start_binned", "avg_placement"),
    "top_dogs": ("stamtavlenamn", "avg_points"),
    "dog": ("typ_av_sok", "avg_points"),
}


@dataclass(frozen=True)
class Dashboard:
    """Dashboard data for one ``selection`` and ``dog`` (``''`` for none).

    All results are derived from the loaded flat table, ``searches``.
    """

    searches: DataFrame
    selection: Selection
    dog: str

    def filter_choices(self) -> DataFrame:
        """Return the choices for the five sidebar filters, in order of first appearance."""
        return overview.filter_choices(self.searches, struct(*LOAD_ORDER))

    def selected(self) -> DataFrame:
        """Return the searches that match the selection."""
        return self.searches.filter(self.selection.matches())

    def dogs_on_offer(self) -> DataFrame:
        """Return the dogs available under this selection, in order of first appearance."""
        return overview.get_dog_choices(self.selected(), struct(*LOAD_ORDER))

    def dog_searches(self) -> DataFrame:
        """Return the selected dog's searches, applying only the type and class filters."""
        is_selected_dog = (col("stamtavlenamn") == self.dog) & lit(self.dog != "")
        return self.searches.filter(is_selected_dog & self.selection.in_dog_report())

    def recent_searches(self) -> DataFrame:
        """Return the selected dog's ten most recent searches."""
        return dog_reports.recent_searches(self.dog_searches(), struct(*LOAD_ORDER))

    def panels(self) -> dict[str, DataFrame]:
        """Return each panel's DataFrame, keyed by panel name."""
        selected = self.selected()
        return {
            "overview": self._overview(),
            "points_histogram": distributions.compute_histogram(selected, "poang"),
            "faults_histogram": distributions.compute_histogram(selected, "fel"),
            "time_buckets": distributions.time_buckets(selected),
            "points_by_time_bin": distributions.points_by_time_bin(selected),
            "placement_by_start_bin": distributions.placement_by_start_bin(selected),
            "top_dogs": rankings.top_dogs(selected),
            "dog": dog_reports.compute_points_by_search_type(self.dog_searches()),
        }

    def numbers(self) -> DataFrame:
        """Union all panels in long format: ``panel``, ``label``, count ``n``, nullable ``mean``."""

        def to_long_format(name: str, panel: DataFrame) -> DataFrame:
            label_col, mean_col = _PANEL_COLUMNS[name]
            return panel.select(
                lit(name).alias("panel"),
                col(label_col).cast("string").alias("label"),
                col("n" if name == "overview" else "searches").alias("n"),
                (col(mean_col) if mean_col else lit(None).cast("double")).alias("mean"),
            )

        return reduce(
            DataFrame.union, [to_long_format(*item) for item in self.panels().items()]
        )

    def _overview(self) -> DataFrame:
        selected_count = count_if(self.selection.matches()).alias("selected")
        distinct_metrics = ("breeds", "handlers", "organisers")
        counts = overview.overview_counts(
            self.searches, distinct_metrics, selected_count
        )
        return counts.unpivot([], None, "figure", "n")


def open_dashboard(
    spark: SparkSession, table_dir: str, selection: Selection, dog: str | None = None
) -> Dashboard:
    """Build a dashboard from the flat table that a previous refresh wrote to ``table_dir``.

    ``dog`` defaults to the dog of the first search that matches the selection.
    """
    return _build_dashboard(get_searches_table(spark, table_dir).read(), selection, dog)


def open_data_set_dashboard(
    folder: DataFolder, name: str, selection: Selection, dog: str | None = None
) -> tuple[DataSet, Dashboard | None]:
    """Return a single data set and its dashboard, which is ``None`` if loading failed."""
    data_set = open_data_set(folder, name)
    if data_set.status != LOADED:
        return data_set, None
    searches = flatten(data_set.records, keep=["file_name", "record_no"])
    return data_set, _build_dashboard(materialize(searches, "searches"), selection, dog)


def _build_dashboard(
    searches: DataFrame, selection: Selection, dog: str | None
) -> Dashboard:
    if dog is None:
        dog_names = (
            searches.filter(selection.matches())
            .orderBy(*LOAD_ORDER)
            .select("stamtavlenamn")
        )
        dog = next((row["stamtavlenamn"] for row in dog_names.take(1)), "")
    return Dashboard(searches, selection, dog)


def refresh_dashboard(
    folder: DataFolder, table_dir: str, selection: Selection, dog: str | None = None
) -> Dashboard:
    """Load the result files into the flat table in ``table_dir`` and build a dashboard from it."""
    load_searches(folder, table_dir)
    return open_dashboard(folder.spark, table_dir, selection, dog)
