"""Entity resolution queries that match dog names and group related handlers."""

from pyspark.sql import DataFrame, SparkSession

from scentboard.operators import identities
from scentboard.sources.inputs import read_searches


def dog_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map pedigree names that differ only in case, spacing or Unicode form to a canonical name."""
    return identities.map_name_variants(read_searches(spark, tables_dir))


def similar_dog_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pedigree names that are one edit apart and may refer to the same dog."""
    return identities.similar_names(read_searches(spark, tables_dir))


def resolve_dog_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the spelling variants and typos of each pedigree name to a single dog."""
    return identities.resolve_dogs(read_searches(spark, tables_dir))


def handler_dog_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find households and teams as connected components of handlers linked by shared dogs."""
    return identities.group_connected_handlers(read_searches(spark, tables_dir))
