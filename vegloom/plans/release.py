"""Open data release of all plant records, with the locations of protected taxa generalised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators.records import (
    CELL_KEY,
    cell_records,
    cell_values,
    first_observation,
)
from vegloom.operators.surveys import SQUARE_SIZE_M, survey_plots
from vegloom.sources.publishing import publishing
from vegloom.sources.tables import write_table
from vegloom.taxonomy.checklist import resolve_link_paths, deduplicate_by_name


def release_occurrences(
    observations: DataFrame, checklist: DataFrame, locations: DataFrame, folder: str
) -> DataFrame:
    """Publish the ``records`` and ``surveys`` tables, and return their join.

    A survey is flagged ``blurred`` and snapped to the centre of its 10 km grid square if it, or
    another visit to its permanent plot, contains a protected taxon or one of its synonyms. Only
    ``surveys`` stores coordinates, so the exact location cannot leak through ``records``. A rerun
    replaces both tables atomically. Distribute only the current version: an earlier one may
    expose a location that has since been generalised.
    """
    renamed = observations.withColumnsRenamed(
        {"unique_id_sinp": "record_id", "date_min": "observed_on"}
    )
    extra_cols = ["record_id", "observed_on"]
    rows = cell_values(cell_records(renamed, extra_cols)).select(
        *CELL_KEY, "src_seq", "value", *extra_cols
    )
    with publishing(observations.sparkSession, folder) as version_path:
        cells = stage(first_observation(rows).drop("src_seq"))
        sensitive_surveys = _find_sensitive_surveys(
            cells, protected_names(checklist), locations
        )
        surveys = write_table(
            _places(cells, sensitive_surveys, locations), version_path, "surveys"
        )
        records = write_table(cells, version_path, "records")
    return records.join(surveys, "survey")


def protected_names(checklist: DataFrame) -> DataFrame:
    """Return each ``taxon`` that is protected or whose synonym chain includes a protected taxon."""
    protected_ids = checklist.where("watch_status = 'protected'").selectExpr(
        "taxon_id AS reached"
    )
    synonym_links = resolve_link_paths(checklist, "synonym_of").withColumn(
        "reached", F.explode("path")
    )
    protected_links = synonym_links.join(protected_ids, "reached", "left_semi")
    return (
        deduplicate_by_name(checklist)
        .join(protected_links, "taxon_id", "left_semi")
        .select("taxon")
    )


def _find_sensitive_surveys(
    cells: DataFrame, protected_taxa: DataFrame, locations: DataFrame
) -> DataFrame:
    direct_matches = stage(
        cells.join(stage(protected_taxa), "taxon", "left_semi")
        .select("survey")
        .distinct()
    )
    plots = stage(survey_plots(locations))
    sensitive_plots = (
        plots.join(direct_matches, "survey", "left_semi").select("plot_code").distinct()
    )
    same_plot_surveys = plots.join(
        stage(sensitive_plots), "plot_code", "left_semi"
    ).select("survey")
    return direct_matches.union(same_plot_surveys).distinct()


def _places(
    cells: DataFrame, sensitive_surveys: DataFrame, locations: DataFrame
) -> DataFrame:
    latest_locations = (
        locations.dropna(subset=["x_m", "y_m"])
        .groupBy(F.col("numero_releve").alias("survey"))
        .agg(
            *(
                F.max_by(name, "location_id").alias(name)
                for name in ("x_m", "y_m", "precision_m")
            )
        )
    )
    is_blurred = F.col("blurred")
    grid_size = F.lit(SQUARE_SIZE_M)
    blurred_cols = {"precision_m": F.when(F.isnotnull("x_m"), grid_size)} | {
        axis: F.col(axis).cast("long") - F.pmod(axis, grid_size) + SQUARE_SIZE_M // 2
        for axis in ("x_m", "y_m")
    }
    return (
        cells.select("survey")
        .distinct()
        .join(sensitive_surveys.withColumn("blurred", F.lit(True)), "survey", "left")
        .fillna({"blurred": False})
        .join(latest_locations, "survey", "left")
        .withColumns(
            {
                name: F.when(is_blurred, expr).otherwise(F.col(name))
                for name, expr in blurred_cols.items()
            }
        )
    )
