"""Aggregate survey attributes from denormalised rows that may hold conflicting values.

Rows are first deduplicated into each survey's *variants*: its distinct attribute combinations. Most
surveys have a single variant, which is used as is. For the rest, values are deduplicated before
they are collected, so an array never holds more than the report has to display.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS
from vegloom.distributed.staging import stage
from vegloom.functions.values import is_floating_type, literal_array
from vegloom.schema import ATTRIBUTE_COLUMNS


def present_attributes(
    observations: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> list[str]:
    """Return the attribute columns present in the DataFrame, in report order."""
    columns = set(observations.columns)
    return [name for name in attributes if name in columns]


def select_attributes(
    observations: DataFrame,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the survey attributes in report order, skipping missing columns."""
    return observations.select(
        *by, "src_seq", *present_attributes(observations, attributes)
    )


def attribute_texts(
    observations: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> Column:
    """Return each row's attributes as an array of strings, with NaN converted to null."""
    float_columns = {
        field.name for field in observations.schema if is_floating_type(field.dataType)
    }

    def cast_to_string(name: str) -> Column:
        string_col = F.col(f"`{name}`").cast("string")
        return (
            F.when(~F.isnan(f"`{name}`"), string_col)
            if name in float_columns
            else string_col
        )

    return F.array(*map(cast_to_string, attributes))


def attribute_variants(
    observations: DataFrame,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return each ``survey``'s distinct attribute combinations as ``texts``, with NaN as null.

    ``first_seq``, ``n_rows`` and any extra ``aggregates`` over ``src_seq`` are computed per variant.
    """
    float_columns = {
        field.name for field in observations.schema if is_floating_type(field.dataType)
    }
    group_keys = {"survey": "numero_releve"}
    text_exprs = []
    for index, name in enumerate(attributes):
        value_alias = f"_value{index}"
        text_expr = f"string(_value{index})"
        group_keys[value_alias] = f"`{name}`"
        if name in float_columns:
            # Grouping would merge 0.0 with -0.0, which have different string representations.
            group_keys[f"_zero{index}"] = f"if(`{name}` = 0, string(`{name}`), NULL)"
            text_expr = (
                f"if(isnan({value_alias}), NULL, coalesce(_zero{index}, {text_expr}))"
            )
        text_exprs.append(text_expr)
    aggregates = {"first_seq": F.min("src_seq"), "n_rows": F.count("*"), **aggregates}
    return (
        observations.where(F.isnotnull("numero_releve"))
        .selectExpr(
            *by, "src_seq", *(f"{expr} AS {key}" for key, expr in group_keys.items())
        )
        .groupBy(*by, *group_keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(
            *by, "survey", f"array({', '.join(text_exprs)}) AS texts", *aggregates
        )
    )


def split_variants(
    variants: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split variants into those of single-variant surveys and those of surveys with conflicts."""
    key = [*by, "survey"]
    conflict_keys = stage(variants.groupBy(key).count().where("count > 1").select(key))
    return variants.join(conflict_keys, key, "left_anti"), variants.join(
        conflict_keys, key, "left_semi"
    )


def unpivot_variants(variants: DataFrame) -> DataFrame:
    """Explode ``texts`` into one row per element, with a 1-based ``attribute_pos`` and ``value``."""
    return (
        variants.selectExpr("*", "posexplode(texts) AS (index, value)")
        .withColumn("attribute_pos", F.expr("index + 1L"))
        .drop("texts", "index")
    )


def distinct_values(variants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct non-null values per survey and attribute, with ``first_seq`` and ``n_rows``."""
    return (
        unpivot_variants(variants)
        .where(F.isnotnull("value"))
        .groupBy(*by, "survey", "attribute_pos", "value")
        .agg(F.min("first_seq").alias("first_seq"), F.sum("n_rows").alias("n_rows"))
    )


def attribute_name(attributes: Sequence[str]) -> Column:
    """Look up the ``attribute`` name for ``attribute_pos``."""
    return F.element_at(literal_array(attributes), F.expr("int(attribute_pos)")).alias(
        "attribute"
    )


def survey_header(
    variants: DataFrame,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    separator: str = DEFAULT_CONVENTIONS.separator,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Build the attribute block in long format, omitting attributes with no value for a survey.

    If ``positions`` is given, ``survey_pos`` is added to each row. Single-variant surveys are joined
    before unpivoting, so the lookup happens once per survey rather than once per attribute.
    """
    key = [*by, "survey"]
    consistent, conflicting = split_variants(variants, by)
    merged = _concat_distinct_values(conflicting, separator, by)
    if positions is not None:
        consistent = consistent.join(positions, key)
        merged = merged.join(positions, key)
        key = [*key, "survey_pos"]
    entries = merged.union(
        unpivot_variants(consistent).select(merged.columns).dropna(subset="value")
    )
    return entries.select(*key, "attribute_pos", attribute_name(attributes), "value")


def survey_summary(
    observations: DataFrame,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    separator: str = DEFAULT_CONVENTIONS.separator,
) -> DataFrame:
    """Build the site table: one row per survey, one string column per attribute, '' if missing."""
    names = present_attributes(
        observations, list(dict.fromkeys(["numero_releve", *attributes]))
    )
    consistent, conflicting = split_variants(
        stage(attribute_variants(observations, names))
    )
    merged = as_site_table(_concat_distinct_values(conflicting, separator), names)
    return merged.union(texts_as_columns(consistent, names))


def as_site_table(header: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Pivot a long-format attribute block to one row per survey, filling missing values with ''."""
    value_map = F.map_from_entries(F.collect_list(F.struct("attribute_pos", "value")))
    texts_expr = (
        f"transform(sequence(1L, {len(attributes)}), at -> entries[at]) AS texts"
    )
    grouped = header.groupBy("survey").agg(value_map.alias("entries"))
    return texts_as_columns(grouped.selectExpr(texts_expr), attributes)


def texts_as_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the ``texts`` array into columns with the given names, replacing null with ''."""
    columns = (
        f"coalesce(texts[{index}], '') AS `{name}`" for index, name in enumerate(names)
    )
    return df.selectExpr(*columns)


def _concat_distinct_values(
    variants: DataFrame, separator: str, by: Sequence[str] = ()
) -> DataFrame:
    ordered_values = F.expr("sort_array(collect_list(struct(first_seq, value))).value")
    return (
        distinct_values(variants, by)
        .groupBy(*by, "survey", "attribute_pos")
        .agg(F.array_join(ordered_values, separator).alias("value"))
    )
