"""Match saved export requests against observations without a join.

Requests are treated as job parameters. Their filters are compiled into predicates, and a single
scan tags each row with all the requests it matches.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.functions.values import any_of, literal_array
from vegloom.operators.filters import (
    FILTERED_SOURCE_COLUMNS,
    ExportFilter,
    has_valid_dates,
    matches_token,
    may_match_token,
    parse_token_column,
)

FILTER_COLUMNS = ("surveys", "observers", "dates")

# Maximum requests per scan. Additional requests add scans, which bounds the expression size.
REQUESTS_PER_SCAN = 200


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose date tokens are all valid dates."""
    return requests.where(has_valid_dates(F.col("dates")))


def match_rows_to_requests(
    df: DataFrame, requests: DataFrame, per_scan: int = REQUESTS_PER_SCAN
) -> DataFrame:
    """Return the rows matching at least one valid request, with a ``request_ids`` array.

    A row is duplicated only if its requests are evaluated in different scans. Each scan pushes down
    a predicate so that the source returns only the rows that may match one of its requests.
    """
    request_rows = (
        filter_valid_requests(requests)
        .select("request_id", *FILTER_COLUMNS)
        .toLocalIterator()
    )
    parsed = (
        (request_id, ExportFilter.parse(*filters))
        for request_id, *filters in request_rows
    )
    scans = (_tag_with_request_ids(df, chunk) for chunk in _chunks(parsed, per_scan))
    empty_df = df.withColumn("request_ids", literal_array([], "bigint")).limit(0)
    return reduce(DataFrame.union, scans, empty_df)


def explode_request_ids(matched_rows: DataFrame) -> DataFrame:
    """Explode ``request_ids`` from ``match_rows_to_requests`` into one row per ``request_id``."""
    return matched_rows.withColumn("request_id", F.explode("request_ids")).drop(
        "request_ids"
    )


def request_survey_matches(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's surveys, with their report position and matched and total row counts."""
    # Filters read only three columns, so pre-aggregate to evaluate each combination once.
    variants = stage(
        observations.where(F.col("numero_releve").isNotNull())
        .groupBy(*FILTERED_SOURCE_COLUMNS)
        .agg(F.min("src_seq").alias("first_seq"), F.count("*").alias("n_rows"))
    )
    survey = F.col("numero_releve").alias("survey")
    total_counts = variants.groupBy(survey).agg(F.sum("n_rows").alias("n_total"))
    matched_counts = (
        explode_request_ids(match_rows_to_requests(variants, requests))
        .groupBy("request_id", survey)
        .agg(F.min("first_seq").alias("first_seq"), F.sum("n_rows").alias("n_kept"))
    )
    return (
        add_row_numbers(
            matched_counts, "survey_pos", ["first_seq"], within=["request_id"]
        )
        .join(total_counts, "survey")
        .select("request_id", "survey", "survey_pos", "n_kept", "n_total")
    )


def request_token_audit(
    observations: DataFrame, requests: DataFrame, per_scan: int = REQUESTS_PER_SCAN
) -> DataFrame:
    """Compute match metrics for each request's survey and observer tokens, evaluated individually.

    A ``token`` matches ``n_rows`` rows with ``n_texts`` distinct values; zero suggests a typo. Of
    those rows, ``n_by_wildcard`` do not contain the token literally, e.g. when a ``_`` was not meant
    as a wildcard. ``n_fetched`` is the number of rows a database must return to find the matches.
    """
    source_columns = dict(zip(FILTER_COLUMNS[:2], FILTERED_SOURCE_COLUMNS))
    raw_filters = requests.unpivot(
        "request_id", list(source_columns), "filter", "typed"
    )
    tokens = raw_filters.withColumn(
        "token", F.explode(parse_token_column(F.col("typed")))
    )
    text_counts = stage(
        observations.select(
            *(F.col(column).alias(name) for name, column in source_columns.items())
        )
        .unpivot([], list(source_columns), "filter", "text")
        .groupBy("filter", "text")
        .count()
    )
    text, key = F.col("text"), ["filter", "token"]

    def evaluate_tokens(chunk: list) -> DataFrame:
        match_exprs = (
            F.when(
                (F.col("filter") == name) & may_match_token(text, token),
                F.struct(
                    F.lit(token).alias("token"),
                    matches_token(text, token).alias("matches"),
                ),
            )
            for name, token in chunk
        )
        return text_counts.select("*", F.inline(F.array_compact(F.array(*match_exprs))))

    scans = map(
        evaluate_tokens,
        _chunks(tokens.select(key).distinct().toLocalIterator(), per_scan),
    )
    empty_df = text_counts.selectExpr("*", "'' AS token", "false AS matches").limit(0)
    matched_count = F.when(F.col("matches"), F.col("count"))
    metrics = {
        "n_rows": F.sum(matched_count),
        "n_texts": F.count(matched_count),
        "n_by_wildcard": F.sum(F.when(~text.contains(F.col("token")), matched_count)),
        "n_fetched": F.sum("count"),
    }
    token_metrics = (
        reduce(DataFrame.union, scans, empty_df)
        .groupBy(key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    audit_df = tokens.join(token_metrics, key, "left").fillna(0, list(metrics))
    return audit_df.select("request_id", *key, *metrics)


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk


def _tag_with_request_ids(
    df: DataFrame, requests: list[tuple[int, ExportFilter]]
) -> DataFrame:
    match_exprs = (
        F.when(export_filter.condition(), request_id)
        for request_id, export_filter in requests
    )
    request_ids = F.array_compact(F.array(*match_exprs)).cast("array<bigint>")
    # Filtering on the array column afterwards would make Spark evaluate all the predicates twice.
    non_empty_ids = F.filter(F.array(request_ids), lambda ids: F.size(ids) > 0)
    candidates = df.where(
        any_of(export_filter.source_condition() for _, export_filter in requests)
    )
    return candidates.withColumn("request_ids", F.explode(non_empty_ids))
