"""Tests for the survey, observer and date filters."""

import datetime
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    get_query_plan,
    make_observation,
    to_sorted_rows,
    table,
)
from tests.worked_example import example
from vegloom.operators.filters import (
    ExportFilter,
    InvalidDateError,
    filter_dates,
    filter_observations,
    filter_surveys,
    has_valid_dates,
    extract_literals,
)
from vegloom.operators.requests import (
    explode_request_ids,
    request_token_audit,
    match_rows_to_requests,
)
from vegloom.sources.tables import load_observations, load_table

INVALID_DATES = [
    "2024-13-40",
    "2023-02-29",
    "2024-5-2",
    "20240502",
    "2024-W18-4",
    "0000-01-01",
    "x",
]


def _collect_src_seqs(df) -> list[int]:
    return sorted(row.src_seq for row in df.collect())


def _get_pushed_filters(df) -> str:
    (line,) = (
        line
        for line in get_query_plan(df).splitlines()
        if line.startswith("PushedFilters")
    )
    return line


@pytest.mark.parametrize(
    ("surveys", "observers", "dates", "kept"),
    [
        ("R1", "", "", range(7, 13)),
        (" R3 , ,R4,", "", "", [13, 14, 15]),
        ("R_0", "", "", [7, 8]),
        ("%", "", "", range(1, 16)),
        ("r1", "", "", []),
        ("", "Martin", "", [1, 3, 4, 5, 6, 7, 8]),
        ("", "", "2024-05-03,2024-07-14", [7, 8, 15, 16]),
        ("R2,R3", "Durand", "2024-06-01", [13, 14]),
        (" , ", None, (), range(1, 17)),
        (["R3", " R4"], None, None, [13, 14, 15]),
    ],
)
def test_rows_must_match_a_token_in_every_filter(
    spark, surveys, observers, dates, kept
):
    assert _collect_src_seqs(
        filter_observations(example(spark), surveys, observers, dates)
    ) == list(kept)


@pytest.mark.parametrize(
    ("token", "matched"),
    [
        ("a_b", ["a\nb", "a%b", "a.b", "a\\b", "a_b", "a🌿b"]),
        (r"a\_b", ["a_b"]),
        (r"a\%b", ["a%b"]),
        (r"a\\b", ["a\\b"]),
        (r"\a\.b", ["a.b"]),
        ("a\\", ["a%"]),
        ("[a-z]", []),
        ("' OR '1'='1", []),
    ],
)
def test_wildcards_and_escapes(spark, token, matched):
    survey_numbers = ["a_b", "a%b", "a\\b", "a.b", "a\nb", "a🌿b", "a%", None]
    observations = table(
        spark,
        "observations",
        [make_observation(number, "Poa") for number in survey_numbers],
    )
    rows = filter_surveys(observations, token).collect()
    assert sorted(row.numero_releve for row in rows) == matched


def test_accepts_long_list_of_survey_numbers(spark):
    tokens = [*(f"absent {number}" for number in range(1500)), "R10"]
    assert _collect_src_seqs(filter_surveys(example(spark), tokens)) == [7, 8]


@pytest.mark.parametrize("token", INVALID_DATES)
def test_invalid_date_is_rejected_at_parse_time(token):
    with pytest.raises(InvalidDateError, match=token):
        ExportFilter.parse(dates=f"2024-05-02,{token}")


def test_saved_date_filter_validation_matches_parser(spark):
    valid_dates = [None, "", " ,\t", "2024-02-29, 1500-03-01\xa0"]
    dates_df = make_df(
        spark, "dates string", [(text,) for text in valid_dates + INVALID_DATES]
    )
    assert {
        row.dates for row in dates_df.where(has_valid_dates(F.col("dates"))).collect()
    } == {*valid_dates}


def test_date_matches_timestamp_only_at_midnight(spark):
    rows = [
        (1, datetime.datetime(2024, 5, 2)),
        (2, datetime.datetime(2024, 5, 2, 9, 30)),
    ]
    df = make_df(spark, "src_seq bigint, date_min timestamp_ntz", rows)
    assert _collect_src_seqs(filter_dates(df, "2024-05-02")) == [1]


def test_parse_ignores_token_order_and_duplicates():
    assert ExportFilter.parse("b, a,b", "x") == ExportFilter.parse(["a", "b"], ",x")


def test_filters_are_pushed_down(spark, awkward_dir):
    filtered_df = filter_observations(
        load_observations(spark, awkward_dir), "VOR", "Quer", "2019-06-15"
    )
    pushed_filters = _get_pushed_filters(filtered_df)
    assert "StringContains(numero_releve,VOR)" in pushed_filters
    assert "StringContains(observateurs,Quer)" in pushed_filters
    assert "EqualTo(date_min,2019-06-15)" in pushed_filters


def test_request_matches_are_independent_of_batch_size(spark, awkward_dir):
    observations = load_observations(spark, awkward_dir)
    requests = load_table(spark, awkward_dir, "export_requests")
    single_scan_df, multi_scan_df = (
        explode_request_ids(
            match_rows_to_requests(observations, requests, batch_size)
        ).select("request_id", "src_seq")
        for batch_size in (100, 3)
    )
    assert to_sorted_rows(single_scan_df) == to_sorted_rows(multi_scan_df) != []


@pytest.mark.parametrize(
    ("token", "runs"),
    [
        ("KEL_20%R4", ["KEL", "20", "R4"]),
        (r"a\_b\\c\d", [r"a_b\cd"]),
        ("a\\", ["a%"]),
        ("_%", []),
    ],
)
def test_extract_literals_returns_text_between_wildcards(token, runs):
    assert extract_literals(token) == runs


def test_literals_in_wildcard_patterns_are_pushed_down(spark, awkward_dir):
    observations = load_observations(spark, awkward_dir)
    pushed_filters = _get_pushed_filters(
        filter_observations(observations, "VOR-,KEL_20", "Droz%mard")
    )
    kel, year, vor = (
        f"StringContains(numero_releve,{literal})" for literal in ("KEL", "20", "VOR-")
    )
    assert f"Or(And({kel},{year}),{vor})" in pushed_filters
    assert (
        "StringContains(observateurs,Droz), StringContains(observateurs,mard)"
        in pushed_filters
    )


def test_all_short_tokens_agree_with_regex_reference(spark):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for n in range(1, max_length + 1)
            for chars in product(alphabet, repeat=n)
        ]

    def matches_regex(token, text):
        parts = re.findall(r"\\?.", f"%{token}%")
        pattern = "".join(
            {"%": ".*", "_": "."}.get(part, re.escape(part[-1])) for part in parts
        )
        return bool(re.fullmatch(pattern, text))

    tokens = generate_strings("ab_%\\", 3)
    texts = ["", *generate_strings("ab_%\\", 4)]
    match_flags = F.array(
        *(ExportFilter.parse([token]).condition() for token in tokens)
    )
    result_df = make_df(spark, "numero_releve string", zip(texts)).select(
        "numero_releve", match_flags
    )
    assert dict(result_df.collect()) == {
        text: [matches_regex(t, text) for t in tokens] for text in texts
    }


def test_saved_request_filters_are_combined_and_pushed_down(spark, awkward_dir):
    requests = table(
        spark, "export_requests", [{"surveys": "V_R"}, {"dates": "2019-06-15"}]
    )
    pushed_filters = _get_pushed_filters(
        match_rows_to_requests(load_observations(spark, awkward_dir), requests)
    )
    assert (
        "StringContains(numero_releve,V)" in pushed_filters
        and "EqualTo(date_min,2019-06-15)" in pushed_filters
    )


def test_audit_reports_unmatched_tokens_and_unintended_wildcards(spark):
    survey_numbers = ["K_20", "K_20", "K-20", "20-K", None]
    observations = table(
        spark,
        "observations",
        [make_observation(number, "Poa") for number in survey_numbers],
    )
    request_rows = [
        {"surveys": "K_20, K_20,k", "dates": "never"},
        {"observers": "Ann", "surveys": " ,"},
    ]
    audit_df = request_token_audit(
        observations, table(spark, "export_requests", request_rows), per_scan=2
    )
    assert to_sorted_rows(audit_df) == [
        (1, "surveys", "K_20", 3, 2, 1, 4),
        (1, "surveys", "k", 0, 0, 0, 0),
        (2, "observers", "Ann", 0, 0, 0, 0),
    ]
