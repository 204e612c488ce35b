"""Consistency and completeness checks for survey attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from vegloom.distributed.staging import stage
from vegloom.functions.values import is_floating_type
from vegloom.operators.header import (
    attribute_name,
    attribute_variants,
    distinct_values,
    present_attributes,
    split_variants,
)
from vegloom.operators.surveys import first_non_null
from vegloom.schema import UNDATED_YEAR


def header_conflicts(observations: DataFrame) -> DataFrame:
    """Find attributes with conflicting values within a survey, and suggest the most frequent one.

    Ties are broken by first occurrence.
    """
    attributes = present_attributes(observations)
    frequency_key = F.struct("n_rows", F.bitwise_not("first_seq"))
    aggs = {
        "n_values": F.count("*"),
        "first_value": F.min_by("value", "first_seq"),
        "commonest_value": F.max_by("value", frequency_key),
        "n_dissenting": F.sum("n_rows") - F.max("n_rows"),
    }
    _, conflicting_variants = split_variants(
        stage(attribute_variants(observations, attributes))
    )
    return (
        distinct_values(conflicting_variants)
        .groupBy("survey", "attribute_pos")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .where(F.col("n_values") > 1)
        .select("survey", attribute_name(attributes), *aggs)
    )


def attribute_completeness(observations: DataFrame) -> DataFrame:
    """Return the fraction of surveys with at least one non-empty value, per year and attribute."""
    attributes = present_attributes(observations)
    schema = observations.schema
    has_value_aggs = (
        F.expr(f"any({_build_non_empty_predicate(schema[name])}) AS {name}")
        for name in attributes
    )
    year = F.coalesce(F.year(first_non_null("date_min")), F.lit(UNDATED_YEAR))
    count_aggs = (F.expr(f"count_if({name}) AS {name}") for name in attributes)
    return (
        observations.where(F.isnotnull("numero_releve"))
        .groupBy(F.col("numero_releve").alias("survey"))
        .agg(year.alias("year"), *has_value_aggs)
        .groupBy("year")
        .agg(F.count("*").alias("n_surveys"), *count_aggs)
        .unpivot(["year", "n_surveys"], attributes, "attribute", "n_filled")
        .selectExpr(
            "year",
            "attribute",
            "n_surveys",
            "n_filled",
            "n_filled / n_surveys AS share",
        )
    )


def _build_non_empty_predicate(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"trim({field.name}) != ''"
    if is_floating_type(field.dataType):
        return f"{field.name} != double('NaN')"
    return f"{field.name} IS NOT NULL"
