"""Convert the sparse vegetation matrix to a dense one with explicit absences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div
from vegloom.operators.records import CELL_KEY

# Number of matrix rows per band. Each survey is densified one band at a time.
BAND_ROWS = 256


def densify_cells(
    cells: DataFrame, taxa: DataFrame, surveys: DataFrame, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Densify the sparse matrix so that every survey has every row of the taxon axis.

    An absence has ``observed`` false and the value '', never '0', which means "seen, but not
    estimated". A single shuffle distributes the surveys and their observed cells evenly across
    partitions. Each partition then fills and explodes one band of the axis at a time, regardless of
    the number of taxa, so neither the filled bands nor the dense result are shuffled.
    """
    n_partitions = get_target_parallelism(cells.sparkSession)
    band = floor_div(F.col("taxon_pos") - 1, band_rows)
    bands = stage(
        taxa.groupBy(band.alias("band")).agg(
            F.collect_list(F.struct("taxon_pos", "stratum", "taxon")).alias("rows")
        )
    )
    observed = cells.dropna(subset="survey").join(taxa, ["stratum", "taxon"])
    # Give each hash bucket its own partition, because a survey is small in bytes but costly to expand.
    # Joining on band alone would cause skew, sending all surveys of one or more bands to one task.
    partitioned = (
        observed.select("survey", "taxon_pos", "value")
        .unionByName(surveys.select("survey"), allowMissingColumns=True)
        .withColumn("share", F.pmod(F.hash("survey"), F.lit(n_partitions)))
        .repartitionById(n_partitions, "share")
    )
    # A cell maps to its own band's tile; a row from `surveys` creates a tile in every band.
    is_cell = F.isnotnull("taxon_pos")
    target_bands = F.when(is_cell, F.array(band)).otherwise(
        F.sequence(F.lit(0), "last_band")
    )
    entry = F.when(is_cell, F.struct("taxon_pos", F.coalesce("value", F.lit(""))))
    tiles = (
        partitioned.withColumn("last_band", bands.agg(F.max("band")).scalar())
        .withColumn("band", F.explode(target_bands))
        .groupBy("share", "band", "survey")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("values"),
            F.count_if(~is_cell).cast("int").alias("times_listed"),
        )
        .withColumn("values", F.explode(F.array_repeat("values", "times_listed")))
    )
    replicated_bands = bands.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
    )
    return (
        tiles.join(
            replicated_bands.repartitionById(n_partitions, "share").hint("merge"),
            ["share", "band"],
        )
        .select("survey", "values", F.inline("rows"))
        .withColumn("value", F.try_element_at("values", "taxon_pos"))
        .selectExpr(
            *CELL_KEY, "value IS NOT NULL AS observed", "coalesce(value, '') AS value"
        )
    )
