"""Tests for format-based and bootstrapped PII detection. All identifiers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clippulse.llm import pii, pii_mentions, plans
from clippulse.llm.pii import (
    CREDENTIALS_BOOTSTRAP,
    BootstrapConfig,
    find_pii,
    learn_patterns,
    redact_pii,
)
from clippulse.llm.pii_mentions import fillers_in_each, find_fillers, find_mentions
from tests.helpers import assert_rows, to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

PII_REGEXES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    """Return the valid PII spans matched by the reference regexes, ordered by start and then kind."""
    spans = [
        (kind, *match.span())
        for kind, regex in PII_REGEXES.items()
        for match in re.finditer(regex, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detected_identifiers(pii_df):
    return {
        row["text"][span["start"] : span["end"]]
        for row in records(pii_df)
        for span in row["pii_spans"]
        if span["kind"] == "identifier"
    }


FRAGMENTS = [
    *"@.+- ()_a0é٣\n",
    "255",
    "256",
    "1.2.",
    "a@b.c",
    "4111 1111 1111 1111",
    "555 0100",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=3000)
def test_builtin_pii_kinds_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind in PII_REGEXES
    ] == (find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a.", "+1", "@", "a@", "1-a"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    emails = [
        m
        for m in find_mentions(f"{unit * 100_000}\nme@example.com")
        if m.kind == "email"
    ]
    assert emails[-1].value == "me@example.com" and time.process_time() - start_time < 5


PATTERNS = ["ask _", "to the _", "api key = _", "to _ now", "_ the 0", "οδος : _"]
WORDS = [
    *" \n\t\u00a0_-:=@’İ²7x",
    "Ask ",
    "to ",
    "the ",
    " now",
    "API_key=",
    "ΟΔΟΣ:",
    "a1b2",
    "😂",
]


@pytest.fixture(scope="module")
def wanted(spark):
    return pii._build_pattern_filter(
        spark.createDataFrame(pa.table({"pattern": PATTERNS}))
    )


@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=20).map("".join), max_size=4))
@settings(deadline=None, max_examples=1000)
def test_prefilter_finds_same_fillers_as_full_scan(wanted, texts):
    texts += [
        f"to {value} now" for value in ("__", "bob", "bob7", "b0b", "b0b-7.x")
    ] + [""]
    all_positions = [
        list(range(len(pii_mentions._tokenize_context(text)))) for text in texts
    ]
    expected = [
        find_fillers(wanted, *pair) for pair in zip(texts, all_positions, strict=True)
    ]
    assert fillers_in_each(wanted, pa.array(texts)) == expected


@pytest.mark.parametrize("texts", [[], [""], [" ", "!?"]])
def test_batch_without_words_has_no_fillers(wanted, texts):
    assert fillers_in_each(wanted, pa.array(texts, pa.string())) == [[]] * len(texts)


def test_prefilter_skips_texts_with_only_isolated_pattern_words(wanted, monkeypatch):
    searched_texts = []
    monkeypatch.setattr(
        pii_mentions, "find_fillers", lambda _, text, __: searched_texts.append(text)
    )
    fillers_in_each(
        wanted, pa.array(["now the key to an api is lost", "go to the shop"])
    )
    assert searched_texts == ["go to the shop"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_candidates_include_all_tokens_with_digit_or_at_sign(text):
    def get_candidate_spans(tokens):
        return [token.span() for token in tokens if re.search("[0-9@]", token[0])]

    all_tokens = pii_mentions._TOKEN.finditer(text)
    assert get_candidate_spans(
        pii_mentions._iter_candidate_tokens(text)
    ) == get_candidate_spans(all_tokens)


@pytest.fixture
def contacts(frame):
    """Documents that need two bootstrap iterations to detect every handle.

    Emails seed the first pattern. The handles it extracts seed a second, which finds one more.
    """
    handles = [f"handle_{n}x" for n in range(6)]
    texts = [f"Reach me: user{n}@example.com" for n in range(30)]
    texts += [f"Reach me: {handle}" for handle in handles]
    texts += [f"ping {handle}" for handle in [*handles, "second_hop9"]]
    texts += [
        "Seen with HANDLE_0X today",
        "Reach me: 2024-01-31",
        "Reach me: 4111111111111112",
    ]
    texts += [f"order A{n}0000" for n in range(10)] + ["order me@example.com"] * 50
    return frame(DOCS, enumerate(texts))


def test_bootstrap_expands_from_seeds_iteratively(contacts):
    first_iteration = {*(f"handle_{n}x" for n in range(6)), "HANDLE_0X"}
    single_pass, multi_pass = (
        BootstrapConfig(min_confidence=0.55, iterations=count) for count in (1, 3)
    )
    assert (
        get_detected_identifiers(find_pii(contacts, bootstrap=single_pass))
        == first_iteration
    )
    assert get_detected_identifiers(find_pii(contacts, bootstrap=multi_pass)) == {
        *first_iteration,
        "second_hop9",
    }


def test_pattern_confidence_uses_distinct_values(contacts):
    patterns_df = learn_patterns(contacts, bootstrap=BootstrapConfig(iterations=1))
    confidence = round(30 / 39, 6)
    assert_rows(
        patterns_df,
        [(pattern, 38, confidence) for pattern in ("me : _", "reach me : _")],
    )


def test_custom_seeds_bootstrap_identifiers_without_known_format(frame):
    docs = frame(
        DOCS, [(n, f"login with password=secret{n}pw today") for n in range(5)]
    )
    seeds = frame("value string", [(None,), *((f"SECRET{n}pw",) for n in range(4))])
    assert get_detected_identifiers(find_pii(docs)) == set()
    assert get_detected_identifiers(find_pii(docs, seeds)) == {
        f"secret{n}pw" for n in range(5)
    }


def test_named_credentials_are_detected_and_seed_new_patterns(frame):
    keys = [f"k3y{n}abc" for n in range(6)]
    texts = [f'API_KEY = "{key}"' for key in keys[:5]] + [
        f"sign in with {key}" for key in keys
    ]
    texts += [
        "Password: hunter2x",
        "token = 2024-01-31",
        "a small token",
        "size = 1080x720",
    ]
    pii_df = find_pii(frame(DOCS, enumerate(texts)), bootstrap=CREDENTIALS_BOOTSTRAP)
    assert get_detected_identifiers(pii_df) == {*keys, "hunter2x"}


def test_redacts_any_credential_format_without_propagating_common_words(frame):
    # These credentials are synthetic.
    words = ["correcthorse", "batterystaple", "x9k2p"]
    secrets = [
        *words,
        "1234abcd",
        "ab4111111111111112cd",
        "ab4111111111111111cd",
        "123456789012",
    ]
    cases = {f"password = {secret}": "password = [IDENTIFIER]" for secret in secrets}
    cases |= {
        f"unlock {word}": "unlock [IDENTIFIER]" for word in [*words, "opensesame"]
    }
    cases |= {"İİİİİİİİİİİİ passwd: né": "İİİİİİİİİİİİ passwd: [IDENTIFIER]"}
    cases |= {
        "CorrectHorse again": "[IDENTIFIER] again",
        "secret: the": "secret: [IDENTIFIER]",
    }
    cases |= {
        text: text for text in (f"the {random_text(seed, 3)}" for seed in range(20))
    }
    redacted_df = redact_pii(
        frame(DOCS, enumerate(cases)), bootstrap=CREDENTIALS_BOOTSTRAP
    )
    assert to_sorted_rows(redacted_df) == list(enumerate(cases.values()))


def test_learned_pattern_extracts_plain_tokens_unless_too_generic(frame):
    # These email addresses and handles are synthetic.
    texts = [
        f"{prefix} user{n}@example.com"
        for n in range(9)
        for prefix in ("Reach me:", "to")
    ]
    texts += ["Reach me: jane_doe", "thanks, Jane_Doe", "ask bob"]
    texts += [f"to {random_text(seed, 1)}" for seed in range(20)]
    pii_df = find_pii(frame(DOCS, enumerate(texts)), frame("value string", [("Bob",)]))
    assert get_detected_identifiers(pii_df) == {"jane_doe", "Jane_Doe", "bob"}


def test_redaction_merges_overlapping_spans_and_preserves_other_data(frame):
    padding = random_text(0, 300_000)
    cases = {
        "😂 a@b.cd, 10.0.0.1 or 10.0.0.256": "😂 [EMAIL], [IP] or 10.0.0.256",
        "pay 4111-1111-1111-1111; call +1 (555) 010-0199.": "pay [CARD]; call [PHONE].",
        "root@10.0.0.1!": "[EMAIL]!",
        f"{padding} a@b.cd": f"{padding} [EMAIL]",
    }
    docs = with_clashing_columns(
        frame(DOCS, [*EDGE_CASE_ROWS, *((None, text) for text in cases)] * 2)
    )
    expected_df = frame(
        DOCS, [*EDGE_CASE_ROWS, *((None, text) for text in cases.values())] * 2
    )
    assert to_sorted_rows(redact_pii(docs)) == to_sorted_rows(
        with_clashing_columns(expected_df)
    )


def test_handles_edge_case_rows_and_empty_input(frame):
    pii_df = find_pii(with_clashing_columns(frame(DOCS, EDGE_CASE_ROWS)))
    assert [row["pii_spans"] for row in records(pii_df)] == [[]] * len(EDGE_CASE_ROWS)
    assert find_pii(frame(DOCS, [])).collect() == []


def test_plan_reports_all_builtin_pii_spans(spark, archive):
    texts = dict(
        to_sorted_rows(plans.load(spark, archive, "documents").select("doc_id", "text"))
    )
    rows = records(plans.personal_data(spark, archive))
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in PII_REGEXES
    )
    for row in rows:
        spans = find_reference_spans(texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in PII_REGEXES
        ] == serialized
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PII_REGEXES
        )
