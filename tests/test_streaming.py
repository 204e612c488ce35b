"""Tests for streaming jobs with late data, duplicate deliveries and restarts."""

import datetime
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HERB,
    make_arrow_table,
    change,
    moment,
    make_observation,
    to_sorted_rows,
    read_stored_rows,
    table,
)
from vegloom.schema import REQUIRED_COLUMNS
from vegloom.streaming.daily_edits import DailyEditCountStream
from vegloom.streaming.edit_sessions import EditSessionStream
from vegloom.streaming.intake import ExtractIngestionStream
from vegloom.streaming.job import StreamQuerySpec
from vegloom.streaming.report import CellStream, HeaderStream, SummaryStream
from vegloom.streaming.watchlist import WatchlistStream

_DAY, _WEEK = 24 * 60, 7 * 24 * 60


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that feeds batches to a streaming job, restarting the job for each one.

    The last batch fails once after it is written, so Spark replays it on the next start.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batches(job_cls, table_name, batches, *static_dfs):
        class FailingJob(job_cls):
            def flows(self, stream):
                return {
                    name: _make_failing_flow(spec)
                    for name, spec in super().flows(stream).items()
                }

        job_args = spark, str(tmp_path / "job"), *static_dfs
        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                make_arrow_table(table_name, rows),
                input_dir / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="power cut"):
                    FailingJob(*job_args).follow(str(input_dir))
            job = job_cls(*job_args)
            job.follow(str(input_dir))
        return job

    return run_batches


def _make_failing_flow(spec: StreamQuerySpec) -> StreamQuerySpec:
    def write_then_fail(batch_df, version):
        spec.store(batch_df, version)
        raise RuntimeError("power cut")

    return StreamQuerySpec(spec.rows, write_then_fail)


def test_cell_stream_applies_latest_change_regardless_of_arrival_order(spark, feed):
    rows = [
        make_observation("A", "Poa", "1"),
        make_observation("A", "Poa", "2"),
        make_observation("A", "Zea", "3"),
    ]
    batches = [
        [change(1, "D", 50, change_id=1), change(3, "D", 50, change_id=2)],
        [
            change(1, "U", -_WEEK, rows[0], change_id=3),
            change(9, "I", 0, make_observation("B", "Zea", "4")),
        ],
    ]
    job = feed(
        CellStream, "observation_changes", batches, table(spark, "observations", rows)
    )
    assert to_sorted_rows(job.result()) == [
        ("A", HERB, "Poa", 2, "2"),
        ("B", HERB, "Zea", 9, "4"),
    ]


def test_late_row_reorders_header_values(feed):
    def make_row(seq, observer, survey="A"):
        return make_observation(
            survey, None, src_seq=seq, observateurs=observer, pente=float("nan")
        )

    batches = [
        [make_row(5, "x"), make_row(7, "y"), make_row(8, "")],
        [make_row(1, "y"), make_row(2, "z", None)],
    ]
    header_rows = feed(HeaderStream, "observations", batches).result().collect()
    values = {row.attribute: row.value for row in header_rows}
    assert len(header_rows) == 23
    assert (values["observateurs"], values["pente"]) == ("y;x;", "")


def test_summary_stream_applies_out_of_order_changes(spark, feed):
    rows = [
        make_observation(survey, None, observateurs=name)
        for survey, name in ("Ax", "Ay", "Ax", "Bz")
    ]
    batches = [
        [
            change(1, "D", 50, change_id=1),
            change(4, "U", 50, {**rows[3], "numero_releve": "A"}),
        ],
        [
            change(1, "U", -_WEEK, rows[0], change_id=3),
            change(9, "I", 0, make_observation("C", None)),
        ],
    ]
    job = feed(
        SummaryStream,
        "observation_changes",
        batches,
        table(spark, "observations", rows),
    )
    sites_df = job.result().select("numero_releve", "observateurs")
    assert to_sorted_rows(sites_df) == [("A", "y;x;z"), ("C", "")]


def test_ingestion_archives_each_valid_file_once(spark, feed, tmp_path):
    valid_csv = ",".join(REQUIRED_COLUMNS) + "\r\na\r\n\r\nb"

    def make_file(file_id, minute, content):
        return {"file_id": file_id, "received_at": moment(minute), "content": content}

    batches = [
        [make_file(4, 0, valid_csv), make_file(1, 1, valid_csv), make_file(2, 1, "")],
        [
            make_file(3, 99 * _WEEK, valid_csv),
            make_file(5, 99 * _WEEK, ""),
            make_file(6, 99 * _WEEK, valid_csv + "\n"),
        ],
    ]
    job = feed(ExtractIngestionStream, "extract_files", batches)
    assert to_sorted_rows(job.result()) == [
        (1, "resent", 4, 2),
        (2, "refused", 2, 0),
        (3, "resent", 4, 2),
        (4, "stored", 4, 2),
        (5, "resent", 2, 0),
        (6, "stored", 6, 2),
    ]
    job.compact_archive(f"{tmp_path}/compact")
    raw_df, compacted_df = (
        spark.read.parquet(f"{tmp_path}/{subdir}")
        for subdir in ("job/archive", "compact")
    )
    for archive_df in (job.archive(), raw_df, compacted_df):
        assert to_sorted_rows(archive_df.select("file_id", "content")) == [
            (4, valid_csv),
            (6, valid_csv + "\n"),
        ]


def test_daily_counts_ignore_duplicate_deliveries(feed):
    def make_edit(change_id, seq, changed_minute, received_minute, editor_id=1):
        metadata = {
            "change_id": change_id,
            "received_at": moment(received_minute),
            "editor_id": editor_id,
        }
        return change(seq, "U", changed_minute, **metadata)

    first_edit = make_edit(1, 1, 0, 0)
    late_edit = make_edit(2, 2, 0, _WEEK + 0.001)
    batches = [
        [first_edit, first_edit, make_edit(3, 3, 365 * _DAY, 1, editor_id=None)],
        [late_edit, late_edit, make_edit(4, 4, _WEEK, _WEEK + 1)],
        [
            make_edit(5, 1, _DAY - 1, _DAY - 1 + _WEEK),
            make_edit(6, 5, 100 * _DAY, 100 * _DAY),
        ],
        [first_edit, late_edit],
    ]
    job = feed(DailyEditCountStream, "observation_changes", batches)
    assert to_sorted_rows(job.result().drop("op")) == [
        (datetime.date(2025, 1, 1), 2, 1, 1, 168 * 3600),
        (datetime.date(2025, 1, 8), 1, 1, 1, 60),
        (datetime.date(2025, 4, 11), 1, 1, 1, 0),
        (datetime.date(2026, 1, 1), 1, 1, 0, 60 - 365 * 86_400),
    ]
    assert to_sorted_rows(job.late_changes().select("change_id")) == [(2,)]


@pytest.mark.parametrize("kind", [DailyEditCountStream, EditSessionStream])
def test_out_of_order_and_duplicate_deliveries_lose_no_changes(
    spark, feed, medium_dir, tmp_path, kind
):
    changes = read_stored_rows(medium_dir, "observation_changes")
    table(spark, "observation_changes", changes).write.parquet(f"{tmp_path}/all")
    single_batch_job = kind(spark, f"{tmp_path}/at-once")
    single_batch_job.follow(f"{tmp_path}/all")

    random.Random(0).shuffle(changes)
    job = feed(
        kind,
        "observation_changes",
        [changes[offset::3] + changes[:50] for offset in range(3)],
    )
    assert to_sorted_rows(job.result()) == to_sorted_rows(single_batch_job.result())
    n_counted = sum(row.n_changes for row in job.result().collect())
    editor_by_change = {row["change_id"]: row["editor_id"] for row in changes}
    n_excluded = (
        job.late_changes().count()
        if kind is DailyEditCountStream
        else [*editor_by_change.values()].count(None)
    )
    assert n_counted + n_excluded == len(editor_by_change)


def test_late_edit_merges_two_sessions(feed):
    def make_edit(change_id, changed_minute, survey, received_minute, editor_id=1):
        metadata = {
            "change_id": change_id,
            "received_at": moment(received_minute),
            "editor_id": editor_id,
        }
        return change(
            1,
            "U" if survey else "D",
            changed_minute,
            {"numero_releve": survey},
            **metadata,
        )

    on_time_edits = [
        make_edit(1, 0, "A", 0),
        make_edit(2, 60, "B", 60),
        make_edit(3, 90.001, None, 91),
    ]
    batches = [
        [*on_time_edits, make_edit(4, 75, "C", 75, editor_id=None)],
        [on_time_edits[0], make_edit(5, 30, "A", 9 * _WEEK)],
    ]
    assert to_sorted_rows(
        feed(EditSessionStream, "observation_changes", batches).result()
    ) == [
        (1, moment(0), moment(60), 3, 0, 2),
        (1, moment(90.001), moment(90.001), 1, 1, 0),
    ]


def test_late_observation_with_earlier_date_becomes_first_record(spark, feed):
    taxon_reference = [
        {"taxon_name": "Iris", "watch_status": "protected"},
        {"taxon_name": "Poa"},
        {"taxon_name": "Poa", "watch_status": "invasive"},
    ]
    locations = [
        {"numero_releve": survey, "x_m": -1, "y_m": 10_000} for survey in "ABC"
    ]

    def make_row(seq, survey, taxon, year):
        return make_observation(
            survey, taxon, src_seq=seq, date_min=year and datetime.date(year, 6, 1)
        )

    batches = [
        [
            make_row(5, "A", "Iris", 2020),
            make_row(6, "A", "Poa", 2001),
            make_row(7, "C", "Iris", None),
        ],
        [
            make_row(9, "A", "Iris", 2010),
            make_row(8, "B", "Iris", 2010),
            make_row(1, "lost", "Iris", 2000),
        ],
    ]
    static_dfs = table(spark, "taxon_reference", taxon_reference), table(
        spark, "survey_locations", locations
    )
    assert to_sorted_rows(
        feed(WatchlistStream, "observations", batches, *static_dfs).result()
    ) == [("Iris", -1, 1, "protected", datetime.date(2010, 6, 1), "B", 2)]
