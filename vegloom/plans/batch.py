"""Run all saved export requests in a single job.

Rows matching the same set of requests are aggregated together before being exploded per request,
so overlapping requests share the work on the wide source rows. Each survey's report position is
joined in along the way, so the next shuffle can partition the values directly by page.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.staging import run_concurrently, stage
from vegloom.operators.axes import order_strata, order_taxa, taxa_by_stratum
from vegloom.operators.filters import has_valid_dates
from vegloom.operators.grid import (
    PAGE_WIDTH,
    ReportTables,
    assemble_report,
    variant_tables,
)
from vegloom.operators.header import attribute_variants, present_attributes
from vegloom.operators.records import (
    CELL_KEY,
    cell_records,
    cell_values,
    first_observation,
)
from vegloom.operators.requests import (
    explode_request_ids,
    match_rows_to_requests,
    filter_valid_requests,
)
from vegloom.sources.publishing import publishing
from vegloom.sources.sheets import get_sheets_path, write_report
from vegloom.sources.tables import prepare_observations, write_table

# Skew threshold: surveys with more plant records than this are pre-aggregated before the shuffle.
CROWDED_RECORDS = 1000

_REQUEST = ["request_id"]
_REQUESTS = ["request_ids"]


def export_requested_reports(
    observations: DataFrame,
    requests: DataFrame,
    folder: str,
    page_width: int = PAGE_WIDTH,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Publish each valid request's report as ``sheets/request_id=<id>``, and return the manifest.

    The source is read once and all reports are built together, keyed by request. A request with an
    invalid date gets the status ``bad_date`` in the ``manifest`` table and does not block the others.
    """
    observations = prepare_observations(observations, attributes=conventions.attributes)
    with publishing(observations.sparkSession, folder) as edition:
        matched_rows = stage(
            match_rows_to_requests(observations.drop("unique_id_sinp"), requests)
        )
        reports = filter_valid_requests(requests).select("request_id")
        pair_counts = explode_request_ids(
            stage(_count_stratum_taxon_pairs(matched_rows, conventions))
        )
        records = cell_values(
            cell_records(matched_rows, _REQUESTS, conventions), conventions
        )
        header_tables, strata, record_counts = run_concurrently(
            observations.sparkSession,
            lambda: _build_header_tables(matched_rows, reports, conventions),
            lambda: _build_strata(pair_counts, conventions),
            lambda: stage(records.groupBy("survey", *_REQUESTS).count()),
        )
        cells = _build_cells(records, record_counts, header_tables.surveys)
        tables = replace(
            header_tables,
            taxa=order_taxa(strata, _REQUEST).drop("stratum_pos"),
            cells=cells,
        )
        write_report(assemble_report(tables, page_width), get_sheets_path(edition))
        return write_table(
            _build_manifest(requests, pair_counts, tables), edition, "manifest"
        )


def _count_stratum_taxon_pairs(
    matched_rows: DataFrame, conventions: Conventions
) -> DataFrame:
    """Count ``n_rows`` per set of matching requests, stratum and taxon, including null taxa."""
    stratum = F.coalesce("strate_vegetation", F.lit(conventions.default_stratum)).alias(
        "stratum"
    )
    grouped = matched_rows.groupBy(*_REQUESTS, stratum, F.col("lb_nom").alias("taxon"))
    return grouped.agg(F.count("*").alias("n_rows"))


def _build_header_tables(
    matched_rows: DataFrame, reports: DataFrame, conventions: Conventions
) -> ReportTables:
    attributes = present_attributes(matched_rows, conventions.attributes)
    variants = explode_request_ids(
        stage(attribute_variants(matched_rows, attributes, _REQUESTS))
    )
    return variant_tables(variants, attributes, reports, conventions, placed=True)


def _build_strata(pair_counts: DataFrame, conventions: Conventions) -> DataFrame:
    strata = taxa_by_stratum(pair_counts.dropna(subset="taxon"), _REQUEST)
    return order_strata(strata, conventions.stratum_order, _REQUEST)


def _build_cells(
    records: DataFrame, record_counts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Build each request's cells with their ``survey_pos``.

    ``record_counts`` holds the ``count`` of records per survey and set of matching requests. A
    regular survey is shuffled once, to deduplicate its cells for all requests and join its positions.
    A skewed or partially matched survey is pre-aggregated and then deduplicated per request.
    """
    is_skewed_or_partial = (F.count("*") > 1) | (F.sum("count") > CROWDED_RECORDS)
    survey_flags = record_counts.groupBy("survey").agg(
        is_skewed_or_partial.alias("is_uneven")
    )
    flagged_surveys = stage(survey_flags.where("is_uneven").select("survey"))
    join_key = [*_REQUEST, "survey"]

    regular_records = records.join(flagged_surveys, "survey", "left_anti").repartition(
        "survey"
    )
    request_positions = explode_request_ids(record_counts).join(positions, join_key)
    shared_cells = first_observation(regular_records.drop(*_REQUESTS)).join(
        request_positions, "survey"
    )

    pre_aggregated = first_observation(
        records.join(flagged_surveys, "survey", "left_semi"), _REQUESTS
    )
    per_request_cells = first_observation(
        explode_request_ids(pre_aggregated).join(positions, join_key),
        [*_REQUEST, "survey_pos"],
    )

    output_columns = [*_REQUEST, "survey_pos", *CELL_KEY, "value"]
    return stage(
        shared_cells.select(output_columns).union(
            per_request_cells.select(output_columns)
        )
    )


def _build_manifest(
    requests: DataFrame, pair_counts: DataFrame, tables: ReportTables
) -> DataFrame:
    tables_by_metric = {
        "n_surveys": tables.surveys,
        "n_pairs": tables.taxa,
        "n_cells": tables.cells,
    }
    request_validity = requests.select(
        "request_id", has_valid_dates(F.col("dates")).alias("valid")
    )
    count_dfs = [
        table.select("request_id", F.lit(1).alias(name))
        for name, table in tables_by_metric.items()
    ]
    count_dfs.append(pair_counts.select("request_id", "n_rows"))
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("n_rows", *tables_by_metric)
    }
    is_valid = F.bool_or("valid")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            count_dfs,
            request_validity,
        )
        .groupBy("request_id")
        .agg(
            F.when(is_valid, "written").otherwise("bad_date").alias("status"),
            *(F.when(is_valid, total).alias(name) for name, total in totals.items()),
        )
    )
