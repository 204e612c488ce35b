"""Queries that run each step of the report pipeline on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators import axes, filters, grid, header, records, requests
from vegloom.operators.dense import densify_cells
from vegloom.sources.sheets import concat_cells
from vegloom.sources.tables import load_observations, load_table


def filter_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter raw observations by survey and observer patterns, with wildcards and escapes."""
    return filters.filter_observations(
        load_observations(spark, sf_dir),
        surveys=r" R1 , ,VOR\_20,KEL_202,TAZ%R7,\NIV-",
        observers="Quervalin,ard ,ière",
        dates=" , ",
    )


def filter_surveys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter observations to two survey series by survey number."""
    return filters.filter_surveys(load_observations(spark, sf_dir), "VOR-,KEL_20")


def filter_observers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter observations to those involving either of two observers."""
    return filters.filter_observers(
        load_observations(spark, sf_dir), "Quervalin, d'Ambrulec"
    )


def filter_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter observations to three survey dates."""
    dates = "2019-06-15,2022-05-21,2024-06-08"
    return filters.filter_dates(load_observations(spark, sf_dir), dates)


def request_survey_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the surveys that each saved request matches, fully or partially."""
    saved_requests = load_table(spark, sf_dir, "export_requests")
    return requests.request_survey_matches(
        load_observations(spark, sf_dir), saved_requests
    )


def request_token_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit saved requests for tokens that match nothing or match extra rows through wildcards."""
    return requests.request_token_audit(
        load_observations(spark, sf_dir), load_table(spark, sf_dir, "export_requests")
    )


def select_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select every observation's survey attributes in report order."""
    return header.select_attributes(load_observations(spark, sf_dir))


def survey_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the site table, concatenating the distinct values where a survey's rows conflict."""
    return header.survey_summary(load_observations(spark, sf_dir))


def survey_axis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the surveys in the report's column order."""
    return axes.survey_axis(load_observations(spark, sf_dir))


def taxon_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a plant record for every row with a taxon, filling null strata with the default."""
    return records.default_stratum(
        records.taxon_records(load_observations(spark, sf_dir))
    )


def distinct_taxon_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the plant records first, then fill null strata with the default."""
    plant_records = records.taxon_records(load_observations(spark, sf_dir))
    return records.default_stratum(records.distinct_records(plant_records))


def recode_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the cover code and the protocol-specific cell value to every plant record."""
    plant_records = records.taxon_records(load_observations(spark, sf_dir))
    return records.cell_values(records.recode_abundance(plant_records))


def taxa_by_stratum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct taxa of each stratum, sorted and joined with '|'."""
    strata = axes.taxa_by_stratum(taxon_records(spark, sf_dir))
    return strata.withColumn("taxa", F.array_join("taxa", "|"))


def order_strata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the strata in report order, with the number of distinct taxa in each."""
    strata = axes.order_strata(axes.taxa_by_stratum(taxon_records(spark, sf_dir)))
    return strata.select(
        "stratum", "stratum_pos", F.size("taxa").cast("long").alias("n_taxa")
    )


def taxon_axis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the taxa of each stratum in the report's row order, with their survey counts."""
    survey_counts = stage(
        taxon_records(spark, sf_dir)
        .groupBy("stratum", "taxon")
        .agg(F.count_distinct("survey").alias("n_surveys"))
    )
    ordered_taxa = axes.order_taxa(
        axes.order_strata(axes.taxa_by_stratum(survey_counts))
    )
    return ordered_taxa.join(survey_counts, ["stratum", "taxon"])


def survey_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sparse matrix of cover codes, keyed by survey, stratum and taxon."""
    return records.survey_cells(load_observations(spark, sf_dir))


def dense_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the dense matrix in long format, with explicit absences."""
    observations = load_observations(spark, sf_dir)
    surveys = (
        observations.select(F.col("numero_releve").alias("survey")).dropna().distinct()
    )
    taxa = axes.taxon_axis(observations)
    return densify_cells(records.survey_cells(observations), taxa, surveys)


def header_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the attribute rows of every report page, with one cell per survey."""
    return _format_as_text(
        grid.header_block(grid.header_tables(load_observations(spark, sf_dir)))
    )


def taxon_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the matrix rows of every report page, with one cell per survey."""
    return _format_as_text(
        grid.taxon_matrix(grid.matrix_tables(load_observations(spark, sf_dir)))
    )


def survey_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full report in wide format, with a column for each of a page's 250 surveys."""
    tables = grid.report_tables(load_observations(spark, sf_dir))
    return grid.to_wide_format(grid.assemble_report(tables), grid.PAGE_WIDTH)


def _format_as_text(report_rows: DataFrame) -> DataFrame:
    return report_rows.select("page", "row_pos", "stratum", "label", concat_cells())
