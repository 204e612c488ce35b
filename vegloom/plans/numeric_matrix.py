"""Export cover codes as a sparse numeric matrix for ordination and clustering tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.operators.surveys import taxon_weights
from vegloom.sources.publishing import publishing
from vegloom.sources.tables import write_table

ENTRY_COLUMNS = ("row_index", "col_index", "weight", "hellinger")


def export_numeric_matrix(observations: DataFrame, folder: str) -> DataFrame:
    """Publish the survey-by-taxon matrix with strata merged, and return its labelled entries.

    ``entries`` holds the weights and their Hellinger transform by index. ``rows`` and ``columns``
    map the zero-based indices, assigned in code-point order, to surveys and taxa.
    """
    with publishing(observations.sparkSession, folder) as edition:
        weights = stage(taxon_weights(observations))
        totals = weights.groupBy("survey").agg(F.sum("tenths").alias("total"))
        surveys = add_row_numbers(totals, "row_index", ["survey"], start=0)
        taxa = add_row_numbers(
            weights.select("taxon").distinct(), "col_index", ["taxon"], start=0
        )
        indexed_weights = (
            weights.join(surveys, "survey")
            .join(taxa, "taxon")
            .withColumn("weight", F.col("tenths") / 10)
            .withColumn("hellinger", F.sqrt(F.col("tenths") / F.col("total")))
        )
        entries = write_table(
            indexed_weights.select(*ENTRY_COLUMNS), edition, "entries"
        )
        row_labels = write_table(surveys.select("row_index", "survey"), edition, "rows")
        column_labels = write_table(
            taxa.select("col_index", "taxon"), edition, "columns"
        )
    labelled_entries = entries.join(row_labels, "row_index").join(
        column_labels, "col_index"
    )
    return labelled_entries.select("survey", "taxon", *ENTRY_COLUMNS)
