"""Row-level validation and an audit of record IDs, which the export requires but does not check."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import with_group_totals
from vegloom.functions.values import any_of, ascii_lower, null_safe_hash, is_blank
from vegloom.operators.surveys import ALTITUDE_RANGE_M
from vegloom.schema import SOURCE_COLUMNS
from vegloom.sources.publishing import publishing
from vegloom.sources.tables import require_columns, write_table

SLOPE_RANGE_DEGREES = (0, 90)
COVER_RANGE_PERCENT = (0, 100)
COVER_COLUMNS = tuple(name for name in SOURCE_COLUMNS if "recouvrement" in name)

_UUID_PATTERN = r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def build_validation_rules(
    columns: Collection[str] = SOURCE_COLUMNS,
) -> dict[str, Column]:
    """Map each rule name to its violation condition, for a table with the given columns.

    Null dates, null numeric values and absent optional columns do not count as violations.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in columns else F.lit(None)

    def any_out_of_range(bounds: tuple[int, int], *names: str) -> Column:
        return any_of(~col_or_null(name).between(*bounds) for name in names)

    return {
        "no_survey": is_blank(F.col("numero_releve")),
        "no_taxon": is_blank(F.col("lb_nom")),
        "date_order": col_or_null("date_max") < col_or_null("date_min"),
        "altitude_order": col_or_null("altitude_max") < col_or_null("altitude_min"),
        "altitude_range": any_out_of_range(
            ALTITUDE_RANGE_M, "altitude_min", "altitude_max"
        ),
        "slope_range": any_out_of_range(SLOPE_RANGE_DEGREES, "pente")
        & ~F.isnan(col_or_null("pente")),
        "cover_range": any_out_of_range(COVER_RANGE_PERCENT, *COVER_COLUMNS),
        "area": col_or_null("surface") <= 0,
    }


def validate_observations(observations: DataFrame, folder: str) -> DataFrame:
    """Split the rows into ``clean`` and ``quarantine`` tables, and publish both atomically.

    Quarantined rows list their violations in ``rules``. Returns one row per violation.
    """
    rules = build_validation_rules(require_columns(observations).columns)
    is_invalid = F.coalesce(any_of(rules.values()), F.lit(False))
    violated_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    invalid_rows = observations.where(is_invalid).withColumn("rules", violated_rules)
    with publishing(observations.sparkSession, folder) as version_path:
        write_table(observations.where(~is_invalid), version_path, "clean")
        quarantine = write_table(invalid_rows, version_path, "quarantine")
    return quarantine.select(
        "src_seq",
        F.explode("rules").alias("rule"),
        F.col("numero_releve").alias("survey"),
    )


def record_id_audit(observations: DataFrame) -> DataFrame:
    """Return the rows whose ID is ``missing``, ``malformed``, ``conflicting`` or ``repeated``.

    IDs are compared case-insensitively. Rows with the same ID conflict if they differ in any other
    source column; only a hash of those columns is shuffled.
    """
    content_cols = [name for name in SOURCE_COLUMNS[1:] if name in observations.columns]
    hashed_rows = observations.select(
        "src_seq",
        ascii_lower(F.col("unique_id_sinp")).alias("record_id"),
        null_safe_hash(*content_cols).alias("content"),
    )
    aggs = {
        "n_rows": (F.sum, F.lit(1)),
        "first_seq": (F.min, F.col("src_seq")),
        "lowest": (F.min, F.col("content")),
        "highest": (F.max, F.col("content")),
    }
    issue = (
        F.when(~F.col("record_id").rlike(_UUID_PATTERN), "malformed")
        .when(F.col("lowest") != F.col("highest"), "conflicting")
        .when(F.col("n_rows") > 1, "repeated")
    )
    invalid_ids = with_group_totals(
        hashed_rows, ["record_id"], "src_seq", aggs, having=issue.isNotNull()
    )
    missing_ids = observations.where(F.isnull("unique_id_sinp")).select(
        "src_seq", F.lit("missing").alias("issue")
    )
    return invalid_ids.select(
        "src_seq", "record_id", issue.alias("issue"), "n_rows", "first_seq"
    ).unionByName(missing_ids, allowMissingColumns=True)
