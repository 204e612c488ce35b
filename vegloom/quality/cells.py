"""Audits of how abundance recoding and keep-first deduplication affect the plant records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import HERB_LAYER, SHRUB_LAYER, TREE_LAYER
from vegloom.distributed.skew import with_group_totals
from vegloom.functions.abundance import SCALE_CODES, cover_percent
from vegloom.operators.records import (
    CELL_KEY,
    cell_records,
    cell_values,
    first_observation,
    taxon_records,
)
from vegloom.operators.surveys import first_non_null

# Maps each layer to the survey attribute that holds its declared total cover.
DECLARED_COVER_COLUMNS = {
    TREE_LAYER: "strate_arboree_recouvrement",
    SHRUB_LAYER: "strate_arbustive_recouvrement",
    HERB_LAYER: "strate_herbacee_recouvrement",
}


def abundance_recode_audit(observations: DataFrame) -> DataFrame:
    """Return the recoded value for each protocol and label, and whether it is ``on_scale``."""
    label_stats = (
        taxon_records(observations)
        .groupBy("protocol", "abundance")
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.count("*").alias("n_rows"),
            F.count_distinct("survey").alias("n_surveys"),
        )
    )
    on_scale = F.coalesce(F.col("value").isin(*SCALE_CODES), F.lit(False)).alias(
        "on_scale"
    )
    return cell_values(label_stats).select(
        "first_seq", "protocol", "abundance", "value", on_scale, "n_rows", "n_surveys"
    )


def cell_conflicts(observations: DataFrame) -> DataFrame:
    """Find cells with conflicting values, of which the report keeps only the first."""
    value_stats = (
        cell_values(cell_records(observations))
        .groupBy(*CELL_KEY, "value")
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.max("src_seq").alias("last_seq"),
            F.count("*").alias("n_rows"),
        )
    )
    return (
        value_stats.groupBy(*CELL_KEY)
        .agg(
            F.min_by("value", "first_seq").alias("kept_value"),
            F.max_by("value", "last_seq").alias("last_value"),
            F.count("*").alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.col("n_values") > 1)
    )


def report_row_accounting(observations: DataFrame) -> DataFrame:
    """Return each source row's outcome in the matrix, and the row retained for its cell.

    The ``fate`` column is one of ``no_taxon``, ``no_survey``, ``used``, ``repeat`` (same label and
    protocol as the retained row) or ``overridden``.
    """
    record = F.struct("src_seq", "abundance", "protocol")
    with_used_row = with_group_totals(
        cell_records(observations), CELL_KEY, "src_seq", {"used": (F.min, record)}
    )
    matches_used_row = F.struct("abundance", "protocol") == F.struct(
        "used.abundance", "used.protocol"
    )
    outcome = (
        F.when(F.col("src_seq") == F.col("used.src_seq"), "used")
        .when(matches_used_row, "repeat")
        .otherwise("overridden")
    )
    cell_rows = with_used_row.select(
        "src_seq", outcome.alias("fate"), F.col("used.src_seq").alias("used_seq")
    )
    null_key_rows = observations.where(
        F.isnull("lb_nom") | F.isnull("numero_releve")
    ).select(
        "src_seq",
        F.when(F.isnull("lb_nom"), "no_taxon").otherwise("no_survey").alias("fate"),
    )
    return cell_rows.unionByName(null_key_rows, allowMissingColumns=True)


def stratum_cover_check(observations: DataFrame) -> DataFrame:
    """Compare each layer's declared cover with its combined taxon cover, assuming random overlap."""
    records = (
        cell_records(observations)
        .where(F.col("stratum").isin(*DECLARED_COVER_COLUMNS))
        .withColumn("cover", cover_percent(F.col("protocol"), F.col("abundance")))
    )
    uncovered_fraction = F.product(1 - F.col("cover") / 100)
    implied_cover = (
        first_observation(records)
        .where(F.col("cover").isNotNull())
        .groupBy("survey", "stratum")
        .agg(
            F.count("*").alias("n_cells"),
            (100 * (1 - uncovered_fraction)).alias("implied_cover"),
        )
    )
    declared_cover = observations.groupBy(F.col("numero_releve").alias("survey")).agg(
        *(
            first_non_null(column).alias(column)
            for column in DECLARED_COVER_COLUMNS.values()
        )
    )
    layer_cover_exprs = (
        F.when(F.col("stratum") == layer, F.col(column))
        for layer, column in DECLARED_COVER_COLUMNS.items()
    )
    return implied_cover.join(declared_cover, "survey").select(
        *implied_cover.columns, F.coalesce(*layer_cover_exprs).alias("declared_cover")
    )
