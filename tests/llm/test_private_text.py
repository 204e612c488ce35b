"""Tests for secret and PII redaction. All credentials, addresses and numbers here are fake."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, make_doc_rows
from tests.support import get_query_plan
from vegloom.llm import queries, sanitisation
from vegloom.llm.credentials import (
    DETECTORS,
    SCOPE_BOUNDARY_PATTERN,
    SECRET,
    scan_secrets,
)
from vegloom.llm.sanitisation import sanitise, compute_term_disclosures

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "mAdeUp7Qx/9zLk2Rw+Tn4Vb8Yc3Hs6Jd5Fg1Pq0Z"
EMAIL_ADDRESS = "z.quill@example.com"


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
_SECRET_ATOMS = [
    *" \n=:'\"é😀",
    "token",
    "Api_Key",
    "toKen",
    "ſecret=",
    "abc",
    "0a1b2c3d4e5f",
    FAKE_ACCESS_KEY_ID,
]
_PII_ATOMS = [
    *" .-@+_(1é😀",
    "a@b.c",
    "25",
    "0255.",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010",
]


def _scan_with_reference_patterns(text, patterns):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text, re.ASCII)
        if is_valid(match)
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(len(patterns))]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("job", "kinds", "atoms"),
    [
        (queries.secret_spans, SECRET_PATTERNS, _SECRET_ATOMS),
        (queries.personal_data_spans, PII_PATTERNS, _PII_ATOMS),
    ],
)
def test_base_spans_match_reference_patterns(spark, tmp_path, job, kinds, atoms):
    rng = random.Random(0)
    rows = [
        *make_doc_rows("".join(rng.choices(atoms, k=40)) for _ in range(1500)),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = job(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, *_scan_with_reference_patterns(text or "", kinds))
        for doc_id, text, _ in rows
    ]
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(expected)
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in kinds)
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in kinds
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_weak_matches_are_redacted_only_near_complementary_match(spark, as_if_large):
    benign_texts = [
        f"the build is {FAKE_SECRET_KEY}",
        "user=ann host=db.example.com",
        f"pin=4321 {FAKE_SECRET_KEY}",
        f"[first]\nuser=ann\n[second]\n{FAKE_SECRET_KEY}",
        f"see https://example.com/files/{FAKE_SECRET_KEY}",
    ]
    cases = {text: text for text in benign_texts} | {
        f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": "😀 [ACCESS]\n[OPAQUE]",
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": f"[ACCESS]\n\n{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": f"[ACCESS]{' ' * 200}[OPAQUE]",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": f"[ACCESS]{' ' * 201}{FAKE_SECRET_KEY}",
        "db_user: ann, pwd: 'h!x2'": "db_user: [USER], pwd: '[PASSCODE]'",
        "host=db.example.com password=letmein": "host=[ENDPOINT] [ASSIGN]",
        "pg://ann:h!x@db.example.com:5432/x": "pg://[URL_USER]:[URL_PASSWORD]@[ENDPOINT]/x",
        f"token = {'0a' * 12}.": "[ASSIGN]",
        "uid=7 pin=4321 " * 3000: "uid=[USER] pin=[PASSCODE] " * 3000,
    }
    rows = [
        *make_doc_rows(cases),
        *[(None, f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}", None)] * 2,
    ]
    expected = [*enumerate(cases.values()), *[(None, "[ACCESS]\n[OPAQUE]")] * 2]
    assert to_sorted_tuples(
        scan_secrets(documents(spark, rows)).select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def _brute_force_linked_parts(text, max_gap):
    parts, strong_offsets = [], set()
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            offsets = range(*match.span(0 if detector.strong else 1))
            if detector.accepts(match[1]) and (
                detector.strong or not strong_offsets.issuperset(offsets)
            ):
                parts.append((offsets, detector))
                strong_offsets.update(offsets if detector.strong else ())
    matched_offsets = {offset for offsets, _ in parts for offset in offsets}
    boundaries = {match.start() for match in SCOPE_BOUNDARY_PATTERN.finditer(text)}

    def are_linked(span, other):
        gap = range(min(span.stop, other.stop), max(span.start, other.start))
        return (
            gap.start <= gap.stop
            and len(set(gap) - matched_offsets) <= max_gap
            and not boundaries & set(gap)
        )

    for span, detector in parts:
        candidates = (
            other
            for other, d in parts
            if (d.role == SECRET) != (detector.role == SECRET)
        )
        if detector.strong or any(are_linked(span, other) for other in candidates):
            yield span.start, span.stop, detector.kind


def test_credential_linking_matches_brute_force(spark):
    rng = random.Random(0)
    atoms = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        "user=ann",
        "pin=4321",
        "host=db.example.com",
        "token=abcdefg",
    ]
    atoms += [
        "pg://ann:h!x@localhost",
        f"uid={FAKE_SECRET_KEY}",
        "\n\n",
        *["😀 a remark", "x" * 17] * 6,
    ]
    texts = [" ".join(rng.choices(atoms, k=14)) for _ in range(400)]
    result = scan_secrets(documents(spark, make_doc_rows(texts)), reach=30)
    assert to_sorted_tuples(
        result.select("doc_id", F.inline("spans")).drop("replacement")
    ) == to_sorted_tuples(
        (n, *span)
        for n, text in enumerate(texts)
        for span in _brute_force_linked_parts(text, 30)
    )


def test_intervening_match_does_not_count_towards_link_distance(spark):
    # Template for a fake credentials file.
    template = "[default]\nid = {}\naws_session_{}\n{}aws_secret_access_key = {}"
    token, comments = f"token = {FAKE_SECRET_KEY * 20}", "# a remark\n" * 20
    texts = [
        template.format(FAKE_ACCESS_KEY_ID, token, gap, FAKE_SECRET_KEY)
        for gap in ("", comments)
    ]
    assert to_sorted_tuples(
        scan_secrets(documents(spark, make_doc_rows(texts))).select("doc_id", "text")
    ) == [
        (0, template.format("[ACCESS]", "[ASSIGN]", "", "[OPAQUE]")),
        (1, template.format("[ACCESS]", "[ASSIGN]", comments, FAKE_SECRET_KEY)),
    ]


_COMMON_TEXT = "please ask at the market"


def _make_background_texts(count):
    """Return texts of common words, each made distinct by a numeric suffix."""
    return [f"{_COMMON_TEXT} {n}" for n in range(count)]


def _make_texts_sharing_email():
    """Return email, phone and background texts. Two words occur only in the five sharing an email."""
    email_texts = [
        f"{'please ' * n}ask Zorblatt Martingale, {EMAIL_ADDRESS}" for n in range(1, 6)
    ]
    return email_texts, ["ask at +1 (555) 010-0199"] * 4, _make_background_texts(94)


def _assert_sanitised(spark, cases, background_texts):
    texts, expected = zip(*cases, *zip(background_texts, background_texts))
    result = sanitise(documents(spark, make_doc_rows(texts)))
    assert to_sorted_tuples(result.select("doc_id", "text")) == to_sorted_tuples(
        enumerate(expected)
    )


def _compute_expected_term_spans(texts):
    """Map each distinct text to its ``(start, end, kind)`` term spans, using emails as entities."""

    def stem(word):
        return f"{word[:3]}*"

    email_pattern, texts = PII_PATTERNS["email"][0], set(texts)
    entities = {
        text: {match[0] for match in re.finditer(email_pattern, text)} for text in texts
    }
    words = {
        text: re.findall(r"\w+", re.sub(email_pattern, " ", text).lower())
        for text in texts
    }
    terms = {text: {*words[text], *map(stem, words[text])} for text in texts}
    doc_freq = Counter(
        item for text in texts for item in (*entities[text], *terms[text])
    )
    cooccurrences = Counter(
        pair for text in texts for pair in product(entities[text], terms[text])
    )
    disclosed_entities, global_risky_terms = defaultdict(set), set()
    for (entity, term), count in cooccurrences.items():
        prior = doc_freq[entity] / len(texts)
        pmi = math.log2((count + 0.25 * prior) / (doc_freq[term] + 0.25) / prior)
        if pmi >= max(3, -0.9 * math.log2(prior)):
            disclosed_entities[term].add(entity)
            global_risky_terms |= {term} if 2 * count > doc_freq[term] > 1 else set()

    def find_spans(text):
        risky_terms = global_risky_terms | {
            term for term in terms[text] if disclosed_entities[term] & entities[text]
        }
        matches = (
            match
            for match in re.finditer(r"\w+", text.lower())
            if match[0] in risky_terms
        )
        return [
            (*m.span(), "removed" if stem(m[0]) in risky_terms else "generalised")
            for m in matches
        ]

    return {text: find_spans(text) for text in texts}


def test_disclosure_equals_smoothed_pointwise_mutual_information(spark):
    docs = documents(spark, make_doc_rows(sum(_make_texts_sharing_email(), [])))
    disclosures = {row.term: row for row in compute_term_disclosures(docs).collect()}
    assert disclosures["zorblatt"].bits == pytest.approx(math.log2(100.25 / 5.25))
    assert disclosures["please"].bits == pytest.approx(math.log2(100.25 / 99.25))
    assert disclosures["ask"].bits == pytest.approx(0)
    assert {term for term, row in disclosures.items() if row.too_much} == {
        "zorblatt",
        "zor*",
        "martingale",
    }


def test_term_spans_match_reference_implementation(spark, as_if_large):
    rng = random.Random(0)
    names = ["".join(rng.choices("bcdfghklmn", k=5)).title() for _ in range(2500)]

    def generate_page():
        person_ids = [
            int(rng.paretovariate(0.25)) % 400
            for _ in range(rng.choice([0, 0, 1, 1, 2, 9]))
        ]
        parts = [
            _COMMON_TEXT,
            *rng.sample(names, 2),
            *(names[n] for n in person_ids if rng.random() < 0.7),
        ]
        parts += [
            f"{names[n].lower()}@example.com" for n in person_ids if rng.random() < 0.6
        ]
        return ", ".join(rng.sample(parts, len(parts)))

    texts = [generate_page() for _ in range(2500)]
    texts += [
        *rng.choices(texts, k=300),
        *[texts[3]] * 300,
        *_make_background_texts(20_000),
    ]
    expected = _compute_expected_term_spans(texts)
    result = sanitise(documents(spark, make_doc_rows(texts))).select(
        "doc_id", F.inline("spans")
    )
    actual = to_sorted_tuples(result.where("kind != 'email'").drop("replacement"))
    assert actual == to_sorted_tuples(
        (n, *span) for n, text in enumerate(texts) for span in expected[text]
    )
    assert len({(kind, "@" in texts[n]) for n, *_, kind in actual}) == 4


@pytest.mark.parametrize("everywhere", [False, True])
def test_identifying_terms_are_generalised_or_removed(spark, as_if_large, everywhere):
    email_texts, phone_texts, background_texts = _make_texts_sharing_email()
    texts = [
        *email_texts,
        *phone_texts,
        *background_texts,
        "\ufeff😀 ZORBLATT\ufeff left",
    ]
    expected = [
        *(
            text.replace(
                f"Zorblatt Martingale, {EMAIL_ADDRESS}", "[REMOVED] Mar*, [EMAIL]"
            )
            for text in email_texts
        ),
        *["ask at [PHONE]"] * 4,
        *background_texts,
        "\ufeff😀 [REMOVED]\ufeff left" if everywhere else texts[-1],
    ]
    result = sanitise(documents(spark, make_doc_rows(texts)), everywhere=everywhere)
    assert to_sorted_tuples(result.select("doc_id", "text")) == to_sorted_tuples(
        enumerate(expected)
    )
    assert not re.search("Python|Arrow(?!Converter)|Pandas", get_query_plan(result))


def test_job_reports_identifying_term_in_document_without_identifier(spark, tmp_path):
    rows = make_doc_rows(["ZORBLATT left", *sum(_make_texts_sharing_email(), [])])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data_spans(spark, str(tmp_path))
    assert result.where("doc_id = 0").first().spans == "removed:0:8"


def test_name_is_redacted_regardless_of_frequency_or_distance_from_email(spark):
    cases = [
        (f"ask {name} at {n_copies}@example.com", "ask [REMOVED] at [EMAIL]")
        for name, n_copies in {
            "Unwin": 1,
            "Twyford": 2,
            "Trill": 3,
            "Dexley": 10,
            "Hob": 900,
        }.items()
        for _ in range(n_copies)
    ]
    cases += [
        ("ask Quixby at thrice@example.com", "ask [REMOVED] at [EMAIL]"),
        ("Quixby, thrice@example.com", "[REMOVED], [EMAIL]"),
        ("please ask at thrice@example.com", "please ask at [EMAIL]"),
    ]
    bodies = [f"{_COMMON_TEXT}. " * n for n in range(30, 35)]
    cases += [
        (f"Zorblatt {body}{EMAIL_ADDRESS}", f"[REMOVED] {body}[EMAIL]")
        for body in bodies
    ]
    _assert_sanitised(spark, cases, _make_background_texts(1000))


def test_name_equally_frequent_elsewhere_is_redacted_only_alongside_identifier(spark):
    cases = {
        "ask Zorblatt Martingale at once@example.com": "ask [REMOVED] Mar* at [EMAIL]",
        "ask Quixby at twice@example.com": "ask [REMOVED] at [EMAIL]",
        "please ask at twice@example.com": "please ask at [EMAIL]",
        "ask Vexley at 192.0.2.7": "ask [REMOVED] at [IP]",
        "ask Vexley at the market": "ask Vexley at the market",
    }
    _assert_sanitised(spark, cases.items(), _make_background_texts(5000))


def test_contact_directory_names_are_redacted_without_cross_join(spark, monkeypatch):
    def check_pair_count(*args, original=sanitisation._meetings):
        pairs_df = original(*args)
        assert pairs_df.count() <= 2 * len(entries)
        return pairs_df

    monkeypatch.setattr(sanitisation, "_meetings", check_pair_count)
    entries = [f"name{n} box{n}@example.com\n" for n in range(10_000)]
    cases = [(entry, "nam* [EMAIL]\n") for entry in entries]
    _assert_sanitised(
        spark,
        [("".join(entries), "nam* [EMAIL]\n" * 10_000), *cases],
        _make_background_texts(99),
    )


def test_all_names_are_redacted_from_long_email_list(spark):
    email_list = "".join(f"name{n} box{n}@example.com\n" for n in range(10_000))
    _assert_sanitised(
        spark,
        [(email_list, "[REMOVED] [EMAIL]\n" * 10_000)],
        _make_background_texts(99),
    )


def test_sanitise_scales_to_long_character_runs_and_many_spans(spark):
    benign_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*benign_texts, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000]
    result = sanitise(documents(spark, make_doc_rows(texts))).select(
        F.size("spans"), "text"
    )
    expected = [
        *((0, text) for text in benign_texts),
        (1, "[EMAIL]"),
        (20_000, "é [EMAIL] " * 20_000),
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)
