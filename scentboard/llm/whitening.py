"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The first pass computes the mean. The second centres the vectors and sums their outer products,
first into one matrix per task and then element-wise across tasks. Only that sum is collected to
the driver, where ``spectrum`` finds its leading eigenpairs. The fit uses every vector and shuffles
none. Per-batch ``Moments`` are additive, so a growing dataset can be refitted incrementally
without rereading earlier vectors.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from scentboard.llm.batches import lengths_to_offsets, map_in_slices, iter_slices
from scentboard.llm.spectrum import leading_eigenpairs
from scentboard.sources import filesystem

# The driver holds a few square matrices of this dimension, at 128 MB each.
MAX_DIMS = 4096

_FIT_FILE = "whitening.json"
_SUMS_FILE = "sums.json"
_MATRIX_TABLE = "covariance"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors. ``sums`` is exact for integer input.

    The rows of ``components`` are unit eigenvectors of the covariance matrix, ``variances`` holds
    their eigenvalues in descending order, and ``total_variance`` is the trace of that matrix.
    """

    count: int
    sums: tuple[float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the fitted vectors."""
        return np.array([total / self.count for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later jobs can apply the same transform."""
        text = json.dumps(asdict(self), default=np.ndarray.tolist)
        with filesystem.publishing(spark, path) as folder:
            filesystem.write_text(spark, f"{folder}/{_FIT_FILE}", text)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model saved at ``path`` with no loss of precision."""
        text = filesystem.read_text(
            spark, f"{filesystem.resolve_read_path(spark, path)}/{_FIT_FILE}"
        )
        saved = json.loads(text)
        sums = tuple(saved["sums"])
        variances = np.array(saved["variances"])
        components = np.reshape(saved["components"], (len(variances), len(sums)))
        return cls(saved["count"], sums, components, variances, saved["total_variance"])


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: the vectors' ``count``, ``sums`` and ``covariance``."""

    count: int
    sums: tuple[float, ...]
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"{len(self.sums)} and {len(other.sums)} dimensions do not add up"
            )
        count = self.count + other.count
        sum_pairs = list(zip(self.sums, other.sums))
        # For integer input the difference of the means is rounded once, however large they are.
        delta = [
            (a * other.count - b * self.count) / (self.count * other.count)
            for a, b in sum_pairs
        ]
        self_weight = self.count / count
        other_weight = other.count / count
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        return Moments(
            count,
            tuple(map(sum, sum_pairs)),
            within_cov + self_weight * other_weight * np.outer(delta, delta),
        )

    def fit(self, num_components: int) -> Whitening:
        """Fit up to ``num_components`` principal components; see ``fit_whitening``."""
        if not np.isfinite(self.covariance).all():
            raise OverflowError(
                "the vectors' variance is too large for double precision"
            )
        variances, eigenvectors = leading_eigenpairs(self.covariance, num_components)
        trace = float(np.trace(self.covariance))
        return Whitening(self.count, self.sums, eigenvectors, variances, trace)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the moments to a new directory."""
        dims = len(self.sums)
        rows = pa.ListArray.from_arrays(
            np.arange(dims + 1) * dims, self.covariance.ravel()
        )
        covariance_df = spark.createDataFrame(
            pa.table({"pos": np.arange(dims), "row": rows})
        )
        with filesystem.publishing(spark, path) as folder:
            covariance_df.write.parquet(f"{folder}/{_MATRIX_TABLE}")
            text = json.dumps({"count": self.count, "sums": self.sums})
            filesystem.write_text(spark, f"{folder}/{_SUMS_FILE}", text)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Moments":
        """Load the moments saved at ``path`` with no loss of precision."""
        folder = filesystem.resolve_read_path(spark, path)
        saved = json.loads(filesystem.read_text(spark, f"{folder}/{_SUMS_FILE}"))
        reader = spark.read.schema("pos long, row array<double>")
        rows = reader.parquet(filesystem.literal(f"{folder}/{_MATRIX_TABLE}")).toArrow()
        entries = pc.list_flatten(rows.sort_by("pos")["row"])
        dims = len(saved["sums"])
        return cls(
            saved["count"], tuple(saved["sums"]), entries.to_numpy().reshape(dims, dims)
        )


def compute_moments(df: DataFrame, *, vector_column: str = "embedding") -> Moments:
    """Compute the moments of the vectors that ``fit_whitening`` would use.

    Empty input gives moments that have no effect when merged.
    """
    count, sums = _sums(df, vector_column)
    mean = np.array([total / count for total in sums])
    return Moments(count, sums, _compute_covariance(df, vector_column, mean))


def fit_whitening(
    df: DataFrame, num_components: int, *, vector_column: str = "embedding"
) -> Whitening:
    """Fit up to ``num_components`` principal components using the population covariance.

    Null and empty vectors, and those with a null or non-finite entry, are skipped. So are vectors
    whose length is not the most common one (ties go to the shorter length). Duplicate rows are each
    counted. A direction with zero variance cannot be whitened and yields no component, so input
    with fewer than two distinct vectors has none. Components of equal variance are orthogonal.
    """
    return compute_moments(df, vector_column=vector_column).fit(num_components)


def whiten(
    df: DataFrame, model: Whitening, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector's projections, each divided by its standard deviation.

    The result is null for vectors that fitting would skip. Other columns pass through.
    """
    mean = model.mean
    weights = model.components.T / np.sqrt(model.variances)
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def project(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for vectors in slices:
            is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
            projected = (matrix - mean) @ broadcast_weights.value
            offsets = lengths_to_offsets(is_valid * projected.shape[1])
            yield pa.ListArray.from_arrays(
                offsets, projected.ravel(), mask=pa.array(~is_valid)
            )

    whitened = map_in_slices(project, _coalesce_vector(vector_column), "array<double>")
    return df.withColumn("whitened", whitened)


def identity_error(whitened_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    num_components = len(model.variances)
    covariance = _compute_covariance(whitened_df, "whitened", np.zeros(num_components))
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def _coalesce_vector(column: str) -> Column:
    return coalesce(column, array()).alias("vector")


def _iter_vector_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    return (vectors for batch in batches for vectors in iter_slices(batch["vector"]))


def _filter_valid_vectors(
    vectors: pa.ListArray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dims``, and a float64 matrix of them."""
    is_valid = (vectors.value_lengths().to_numpy() == dims) & (dims > 0)
    entries = vectors.filter(is_valid).flatten().cast(pa.float64(), safe=False)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(is_valid.sum(), dims)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _exact_column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum 64-bit integer columns, adding the high and low 32 bits separately to avoid overflow."""
    high, low = (
        half.sum(axis=0).astype(object) for half in np.divmod(matrix, np.int64(1 << 32))
    )
    return (high << 32) + low


def _sums(df: DataFrame, column: str) -> tuple[int, tuple[float, ...]]:
    """Return the count and element-wise sums of the finite vectors of the most common length."""
    vectors_df = df.select(_coalesce_vector(column))
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    total_type = pa.decimal128(38) if is_integral else pa.float64()
    schema = pa.schema(
        dict.fromkeys(["dims", "pos", "vectors"], pa.int64()) | {"total": total_type}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = Counter(), Counter()
        for vectors in _iter_vector_slices(batches):
            for dims in vectors.value_lengths().unique().to_pylist():
                is_valid, matrix = _filter_valid_vectors(vectors, dims)
                counts[dims] += len(matrix)
                if is_integral:
                    matrix = (
                        vectors.filter(is_valid)
                        .flatten()
                        .to_numpy()
                        .reshape(matrix.shape)
                    )
                totals[dims] += (
                    _exact_column_sums(matrix) if is_integral else matrix.sum(axis=0)
                )
        for dims, count in (+counts).items():
            columns = [
                [dims] * dims,
                list(range(dims)),
                [count] * dims,
                totals[dims].tolist(),
            ]
            yield pa.record_batch(columns, schema)

    partial_sums_df = vectors_df.mapInArrow(sum_partition, from_arrow_schema(schema))
    aggregations = (F.sum(name).alias(name) for name in ("vectors", "total"))
    sums_df = partial_sums_df.groupBy("dims", "pos").agg(*aggregations)
    top_rows = sums_df.orderBy(desc("vectors"), "dims", "pos").limit(MAX_DIMS).collect()
    if not top_rows:
        return 0, ()
    if (dims := top_rows[0]["dims"]) > MAX_DIMS:
        raise ValueError(
            f"vectors of {dims} dimensions are too long; {MAX_DIMS} can be whitened"
        )
    python_type = int if is_integral else float
    return top_rows[0]["vectors"], tuple(
        python_type(row["total"]) for row in top_rows[:dims]
    )


def _compute_covariance(df: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Compute the covariance of the finite vectors with the same length as ``centre``.

    ``centre`` should be at or near their mean. A constant 1 is prepended to each centred vector, so
    the summed outer products also give the count and the residual mean.
    """
    if not (dims := len(centre)):
        return np.zeros((0, 0))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dims + 1, dims + 1))
        for vectors in _iter_vector_slices(batches):
            augmented = np.insert(
                _filter_valid_vectors(vectors, dims)[1] - centre, 0, 1, axis=1
            )
            sums += augmented.T @ augmented
        upper_triangle = sums[np.triu_indices(dims + 1)]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}
        )

    partial_sums_df = df.select(_coalesce_vector(column)).mapInArrow(
        sum_outer_products, "cell long, product double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    row_indices, col_indices = (
        indices[cell_sums["cell"].to_numpy()] for indices in np.triu_indices(dims + 1)
    )
    moments = np.zeros((dims + 1, dims + 1))
    moments[row_indices, col_indices] = moments[col_indices, row_indices] = cell_sums[
        "product"
    ].to_numpy()
    moments /= max(moments[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
