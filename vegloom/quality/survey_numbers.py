"""Checks for survey numbers that do not map one-to-one to field visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.skew import with_group_totals
from vegloom.distributed.staging import stage
from vegloom.functions.values import null_safe_hash
from vegloom.operators.records import cell_records, first_observation


def duplicate_surveys(observations: DataFrame, min_cells: int = 5) -> DataFrame:
    """Find surveys with identical cells and abundance labels under different survey numbers.

    The ``original`` of each group is the first survey in source order. Surveys are compared by cell
    count and a 128-bit fingerprint (the XOR of their cell hashes), so cells are never collected.
    """
    hash_cols = {
        f"hash_{seed}": null_safe_hash("stratum", "taxon", "abundance", seed=seed)
        for seed in (0, 1)
    }
    fingerprints = (
        first_observation(cell_records(observations).withColumns(hash_cols))
        .groupBy("survey")
        .agg(
            F.count("*").alias("n_cells"),
            *(F.bit_xor(name).alias(name) for name in hash_cols),
        )
        .where(F.col("n_cells") >= min_cells)
    )
    first_seqs = observations.groupBy(F.col("numero_releve").alias("survey")).agg(
        F.min("src_seq").alias("first_seq")
    )
    aggs = {
        "group_size": (F.sum, F.lit(1)),
        "first": (F.min, F.struct("first_seq", "survey")),
    }
    duplicates = with_group_totals(
        stage(fingerprints.join(first_seqs, "survey")),
        ["n_cells", *hash_cols],
        "survey",
        aggs,
        having=F.col("group_size") > 1,
    )
    return duplicates.select(
        "survey", F.col("first.survey").alias("original"), "group_size", "n_cells"
    )


def reused_number_visits(observations: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return one row per field visit for each survey number that was used more than once.

    Visits are found by sessionising dates per survey and observer team: a gap of more than
    ``max_gap_days`` starts a new visit. The window runs over distinct dates, which bounds its
    partition size. Taxa are counted last, and only for reused numbers.
    """
    # Wrap the observers in a struct to make the join null-safe.
    rows = observations.dropna(subset=["numero_releve", "date_min"]).selectExpr(
        "numero_releve AS survey",
        "struct(observateurs) AS team",
        "date_min",
        "lb_nom",
        "src_seq",
    )
    day_key = ["survey", "team", "date_min"]
    visit_key = ["survey", "team", "first_date"]
    date_window = Window.partitionBy("survey", "team").orderBy("date_min")
    gap_days = F.datediff("date_min", F.lag("date_min").over(date_window))
    visit_days = stage(
        rows.groupBy(day_key)
        .agg(F.count("*").alias("n_rows"), F.min("src_seq").alias("first_seq"))
        .withColumn(
            "opening",
            F.when(gap_days.isNull() | (gap_days > max_gap_days), F.col("date_min")),
        )
        .withColumn("first_date", F.max("opening").over(date_window))
    )
    aggs = {"n_visits": (F.sum, F.isnotnull("opening").cast("int"))}
    reused = with_group_totals(
        visit_days, ["survey"], "first_seq", aggs, F.col("n_visits") > 1
    )
    visits = (
        rows.join(stage(reused.select(*day_key, "first_date")), day_key)
        .groupBy(visit_key)
        .agg(
            F.max("date_min").alias("last_date"),
            F.count("*").alias("n_rows"),
            F.count_distinct("lb_nom").alias("n_taxa"),
            F.min("src_seq").alias("first_seq"),
        )
        .withColumn("observers", F.col("team.observateurs"))
    )
    return add_row_numbers(
        visits, "visit_no", ["first_date", "first_seq"], within=["survey"]
    ).select(
        "survey", "visit_no", "observers", "first_date", "last_date", "n_rows", "n_taxa"
    )
