"""Build the report's two axes: surveys as columns, strata and taxa as rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.ordering import add_row_numbers, add_running_totals
from vegloom.functions.values import map_values
from vegloom.operators.records import default_stratum, taxon_records


def survey_axis(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number the surveys, including those without taxa, by first appearance in the source."""
    surveys = (
        observations.where(F.isnotnull("numero_releve"))
        .groupBy(*by, F.expr("numero_releve AS survey"))
        .agg(F.min("src_seq").alias("first_seq"), F.count("*").alias("n_rows"))
    )
    numbered = add_row_numbers(surveys, "survey_pos", ["first_seq"], within=by)
    return numbered.select(*by, "survey", "survey_pos", "first_seq", "n_rows")


def taxa_by_stratum(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each stratum's distinct ``taxa``, sorted by code point.

    The array size is bounded by the number of taxa in the flora.
    """
    pairs = records.select(*by, "stratum", "taxon").distinct()
    return pairs.groupBy(*by, "stratum").agg(
        F.sort_array(F.collect_list("taxon")).alias("taxa")
    )


def order_strata(
    strata: DataFrame,
    order: Sequence[str] = DEFAULT_CONVENTIONS.stratum_order,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``stratum_pos``, ranking strata in ``order`` first and the rest by taxon list, then name.

    Also adds ``last_taxon_pos``, the position of the stratum's last matrix row.
    """
    ranks = {stratum: rank for rank, stratum in enumerate(order)}
    rank = F.coalesce(map_values(F.col("stratum"), ranks), F.lit(len(order)))
    increments = {"stratum_pos": F.lit(1), "last_taxon_pos": F.size("taxa")}
    return add_running_totals(strata, increments, [rank, "taxa", "stratum"], within=by)


def order_taxa(strata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ordered strata into one row per taxon, with its matrix row number as ``taxon_pos``."""
    return (
        strata.withColumn("first_taxon_pos", F.expr("last_taxon_pos - size(taxa) + 1"))
        .selectExpr("*", "posexplode(taxa) AS (index, taxon)")
        .selectExpr(
            *by,
            "stratum",
            "taxon",
            "stratum_pos",
            "first_taxon_pos + index AS taxon_pos"
        )
    )


def taxon_axis(
    observations: DataFrame,
    by: Sequence[str] = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Number the matrix rows, including stratum-taxon pairs recorded only without a survey."""
    records = default_stratum(
        taxon_records(observations, by), conventions.default_stratum
    )
    return order_taxa(
        order_strata(taxa_by_stratum(records, by), conventions.stratum_order, by), by
    )
