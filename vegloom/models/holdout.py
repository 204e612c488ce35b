"""Time-based train/test split that holds out recent surveys for evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_TEST_YEAR = 2022


def is_held_out(date: Column, first_test_year: int = FIRST_TEST_YEAR) -> Column:
    """Return true for surveys in or after ``first_test_year``. Undated surveys are not held out."""
    return F.coalesce(F.year(date) >= first_test_year, F.lit(False))
