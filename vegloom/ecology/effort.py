"""Survey effort totals and per-observer activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import UNSTRATIFIED
from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.functions.values import single_bit_mask, floor_div, normalize_text
from vegloom.schema import UNDATED_YEAR

_GROUPING_COLUMNS = ("survey_year", "protocol", "stratum")


def survey_effort_totals(observations: DataFrame) -> DataFrame:
    """Count rows, surveys and taxa by year, protocol and stratum, rolled up to ``depth`` 0.

    Rows are pre-aggregated to distinct surveys and taxa per group before the rollup replicates
    them for each grouping set.
    """
    unpivoted_df = observations.select(
        F.coalesce(F.year("date_min"), F.lit(UNDATED_YEAR)).alias("survey_year"),
        F.coalesce("type_releve", F.lit("")).alias("protocol"),
        F.coalesce("strate_vegetation", F.lit(UNSTRATIFIED)).alias("stratum"),
        F.posexplode(F.array("numero_releve", "lb_nom")).alias("kind", "item"),
    )
    item_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        F.count("*").alias("n_rows")
    )
    depth = len(_GROUPING_COLUMNS) - F.bit_count(F.grouping_id())
    is_survey = F.col("kind") == 0
    has_item = F.col("item").isNotNull()
    grouping_sets = [
        [*_GROUPING_COLUMNS[:level], "kind", "item"]
        for level in range(len(_GROUPING_COLUMNS) + 1)
    ]
    return (
        item_counts_df.groupingSets(grouping_sets, *_GROUPING_COLUMNS, "kind", "item")
        .agg(depth.alias("depth"), F.sum("n_rows").alias("n_rows"))
        .groupBy("depth", *_GROUPING_COLUMNS)
        .agg(
            F.sum(F.when(is_survey, F.col("n_rows"))).alias("n_rows"),
            F.count_if(is_survey & has_item).alias("n_surveys"),
            F.count_if(~is_survey & has_item).alias("n_taxa"),
        )
    )


def parse_observer_names(observers: Column) -> Column:
    """Split an observer string into distinct, lowercased names with normalized whitespace."""
    names = F.transform(F.split(observers, "[,;]"), lambda name: normalize_text(name))
    return F.array_except(names, F.array(F.lit("")))


def observer_activity(observations: DataFrame) -> DataFrame:
    """Count each observer's surveys, taxa, field days and collaborators.

    Each distinct observer string is parsed once, and each team's surveys, taxa and days are
    deduplicated before the join to its members.
    """
    team = F.col("observateurs").alias("team")
    teams_df = observations.select(team).distinct()
    members_df = stage(
        teams_df.withColumn("observer", F.explode(parse_observer_names(F.col("team"))))
    )
    activity_cols = ["numero_releve", "lb_nom", "date_min"]
    activity_df = (
        observations.select(team, *activity_cols)
        .groupingSets(
            [["team", col_name] for col_name in activity_cols], "team", *activity_cols
        )
        .agg(F.count("*"))
        .join(members_df, "team")
        .select("observer", *activity_cols)
        .distinct()
        .groupBy("observer")
        .agg(
            F.count("numero_releve").alias("n_surveys"),
            F.count("lb_nom").alias("n_taxa"),
            F.count("date_min").alias("n_days"),
            F.min("date_min").alias("first_date"),
            F.max("date_min").alias("last_date"),
        )
    )
    return activity_df.join(_count_collaborators(members_df), "observer")


def _count_collaborators(members_df: DataFrame) -> DataFrame:
    """Count collaborators by OR-ing team bitsets (64 observers per row) to avoid listing pairs."""
    # Numbering observers by team packs a large team's bits into few words.
    observers_df = members_df.groupBy("observer").agg(F.min("team").alias("home"))
    numbered_df = add_row_numbers(observers_df, "number", ["home", "observer"], start=0)
    team_bitsets_df = (
        members_df.join(numbered_df, "observer")
        .groupBy("team", floor_div(F.col("number"), 64).alias("word"))
        .agg(F.bit_or(single_bit_mask(F.col("number"))).alias("bits"))
    )
    return (
        members_df.join(team_bitsets_df, "team")
        .groupBy("observer", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("n_people"))
        .groupBy("observer")
        .agg((F.sum("n_people") - 1).alias("n_partners"))
    )
