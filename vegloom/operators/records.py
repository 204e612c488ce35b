"""Transform observations into the cells of the vegetation matrix.

``by`` lists extra grouping keys, used to build several reports in one job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.functions.abundance import cell_value, cover_code

CELL_KEY = ("survey", "stratum", "taxon")

# Maps the source columns of a plant record to their names in the library's tables.
RECORD_COLUMN_MAPPING = {
    "numero_releve": "survey",
    "lb_nom": "taxon",
    "indice_abondance_dominance": "abundance",
    "strate_vegetation": "stratum",
    "type_releve": "protocol",
}


def taxon_records(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a plant record for every row with a non-null taxon, even if its survey is null."""
    records = observations.select(
        *by, "src_seq", *RECORD_COLUMN_MAPPING
    ).withColumnsRenamed(RECORD_COLUMN_MAPPING)
    return records.where(F.col("taxon").isNotNull())


def default_stratum(
    records: DataFrame, label: str = DEFAULT_CONVENTIONS.default_stratum
) -> DataFrame:
    """Fill null strata with the default label. Empty strings are left unchanged."""
    return records.withColumn("stratum", F.coalesce("stratum", F.lit(label)))


def distinct_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the lowest ``src_seq`` of each as ``first_seq``."""
    dedup_columns = [name for name in records.columns if name != "src_seq"]
    deduplicated = records.groupBy(*dedup_columns).agg(
        F.min("src_seq").alias("first_seq")
    )
    return deduplicated.select("first_seq", *dedup_columns)


def cell_records(
    observations: DataFrame,
    by: Sequence[str] = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the records with both a survey and a taxon, filling null strata with the default."""
    records = taxon_records(observations, by).where(F.isnotnull("survey"))
    return default_stratum(records, conventions.default_stratum)


def first_observation(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first record per cell by ``src_seq``, even if a later one is more complete."""
    key = [*by, *CELL_KEY]
    value_columns = [name for name in records.columns if name not in {*key, "src_seq"}]
    return records.groupBy(*key).agg(
        F.min("src_seq").alias("src_seq"),
        *(F.min_by(name, "src_seq").alias(name) for name in value_columns),
    )


def recode_abundance(
    records: DataFrame, scale: Mapping[str, str] = DEFAULT_CONVENTIONS.scale
) -> DataFrame:
    """Add ``code``, the short form of the abundance label, regardless of protocol."""
    return records.withColumn("code", cover_code(F.col("abundance"), scale))


def cell_values(
    records: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Add ``value``, the value displayed in the report, based on each record's protocol."""
    value = cell_value(F.col("protocol"), F.col("abundance"), conventions)
    return records.withColumn("value", value)


def survey_cells(
    observations: DataFrame,
    by: Sequence[str] = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build the sparse vegetation matrix: the first record and value of each observed cell."""
    # Recode before deduplicating so that callers who need only the value shuffle codes, not labels.
    records = cell_values(cell_records(observations, by, conventions), conventions)
    return first_observation(records, by)
