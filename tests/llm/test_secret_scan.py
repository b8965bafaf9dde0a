"""Test secret scanning against Python regular expressions and brute-force entropy calculations.

All credentials in this file are fake.
"""

import hashlib
import math
import random
import string
from collections import Counter

import pytest
import regex

from scentboard.llm import queries
from scentboard.llm.secret_scan import (
    CharacterClass,
    SecretScanConfig,
    find_distinct_secrets,
    max_window_entropy,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows, evaluate, get_executed_plan

FAKE_SECRET = "q7Zp0+Lm3XvB9/tRcW2kYh8NdJ5sFa1G"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def peak(run, window):
    return max(
        entropy(run[start : start + window]) for start in range(len(run) - window + 1)
    )


def brute_force(text, config=SecretScanConfig()):
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in regex.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    spans += [
        (char_class.kind, *match.span())
        for char_class in config.classes
        for match in regex.finditer(
            f"[{regex.escape(char_class.alphabet)}]+", text or ""
        )
        if len(match[0]) >= char_class.window
        and peak(match[0], char_class.window) >= char_class.min_bits
        if not any(regex.fullmatch(allowed, match[0]) for allowed in config.allow_list)
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts, config=SecretScanConfig()):
    secrets_df = (
        with_secrets(table(spark, enumerate(texts)), config)
        .orderBy("doc_id")
        .select("secrets")
    )
    return [[span[:3] for span in row["secrets"]] for row in secrets_df.collect()]


def make_edge_case_texts():
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        FAKE_SECRET,
        "0f" * 12,
    ]
    fragments += [
        *"\"' ==:: \n🐕é.",
        "abc",
        "Z9" * 8,
        "deadbeef",
        "9E107D9D372BB6826BD8",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    return [
        *texts,
        None,
        "",
        "token=token: abcdefg",
        "token=12345",
        "AKIA" + "A" * 15,
        FAKE_SECRET,
        FAKE_SECRET,
    ]


def test_spans_match_brute_force(spark):
    texts = make_edge_case_texts()
    expected = [brute_force(text) for text in texts]
    assert len({span[0] for spans in expected for span in spans}) == 5
    assert scan_secret_spans(spark, texts) == expected


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    letters = CharacterClass("letters", "abcdefé", 6, 1)
    runs = [
        "".join(rng.choices("abcdefé"[: 1 + n % 7], k=6 + n // 7)) for n in range(200)
    ]
    actual = evaluate(spark, lambda run: max_window_entropy(run, letters), runs)
    assert actual == pytest.approx([peak(run, 6) for run in runs], abs=1e-9)


def test_detects_key_inside_low_entropy_padding(spark):
    padded_key = "A" * 300 + FAKE_SECRET + "A" * 300
    assert entropy(padded_key) < 1
    assert scan_secret_spans(spark, [f"🐕 {padded_key}."]) == [
        [("entropy_base64", 2, 2 + len(padded_key))]
    ]


def test_high_recall_on_random_keys_and_no_false_positives_on_prose(spark):
    rng = random.Random(5)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"] * 150
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    assert sum(map(bool, scan_secret_spans(spark, keys))) >= 297
    assert not any(scan_secret_spans(spark, [prose(seed, 500) for seed in range(20)]))


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    false_positives = [
        "1b4e28ba-2fa1-49d7-c83f-0e6795a3d2cb",
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        string.ascii_letters,
        "quickBrownFoxJumpsOverTheLazyDog",
        "/blog/2024/Quick-brown-fox_jumps/v2",
    ]
    assert all(
        scan_secret_spans(spark, false_positives, SecretScanConfig(allow_list=()))
    )
    assert not any(scan_secret_spans(spark, false_positives))
    allow_all_config = SecretScanConfig(allow_list=[".*"])
    assert scan_secret_spans(spark, [f"secret: {FAKE_SECRET}"], allow_all_config) == [
        [("assign", 8, 40)]
    ]


def test_handles_many_secrets_and_long_character_runs(spark):
    line = "é password = hunter22\n"
    password_spans, blob_spans = scan_secret_spans(
        spark, [line * 50_000, "A0" * 100_000 + FAKE_SECRET]
    )
    assert password_spans == [
        ("assign", 22 * i + 13, 22 * i + 21) for i in range(50_000)
    ]
    assert blob_spans == [("entropy_base64", 0, 200_000 + len(FAKE_SECRET))]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, FAKE_SECRET)]), "secrets", "start"
    )
    row = with_secrets(docs).first()
    assert [row[name] for name in (*CONFLICTING_COLUMNS, "start")] == [
        *CONFLICTING_COLUMNS,
        "start",
    ]
    assert row["secrets"][0]["entropy"] == pytest.approx(math.log2(24))
    assert with_secrets(table(spark, [])).isEmpty()


def test_rejects_unreachable_entropy_threshold():
    with pytest.raises(ValueError, match="bits"):
        CharacterClass("digits", string.digits, 20, 3.5)


def test_report_lists_spans_without_shuffle_or_python_udfs(spark, tmp_path):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc_id, text):
        pattern_spans = brute_force(text, SecretScanConfig(classes=()))
        counts = [
            sum(span[0] == rule[0] for span in pattern_spans)
            for rule in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(serialize_spans(pattern_spans).encode()).hexdigest()
        return doc_id, *counts, digest, serialize_spans(brute_force(text))

    docs = list(enumerate(make_edge_case_texts()))
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_secrets(spark, str(tmp_path))
    assert_rows(result, [build_expected_row(*doc) for doc in docs])
    assert not regex.search("Exchange|Python|Arrow", get_executed_plan(result))


def mask_text(text):
    fragments, cursor = [], 0
    for kind, start, end in brute_force(text):
        if start >= cursor:
            fragments += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return text and "".join([*fragments, text[cursor:]])


def test_redaction_masks_all_spans_and_preserves_other_content(spark):
    text_with_bom = f"\ufeff{FAKE_SECRET}\ufeff\ufffe\x00🐕 token={FAKE_SECRET}\ufeff"
    texts = [
        *make_edge_case_texts(),
        text_with_bom,
        "é🐕 secret: hunter22 and so on. " * 20_000,
    ]
    redacted = redact_secrets(
        with_conflicting_columns(table(spark, enumerate(texts)), "secrets")
    )
    expected = [
        (doc_id, mask_text(text), *CONFLICTING_COLUMNS)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(redacted.drop("secrets"), expected)
    assert (
        mask_text(text_with_bom)
        == "\ufeff<entropy_base64>\ufeff\ufffe\x00🐕 token=<assign>\ufeff"
    )


def test_redaction_uses_no_shuffle_or_python_udfs(spark):
    plan = get_executed_plan(
        redact_secrets(spark.range(3).selectExpr("sha(string(id)) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert redact_secrets(table(spark, [])).isEmpty()


def test_lists_each_distinct_secret_once_by_salted_digest(spark, like_a_cluster):
    many_secrets_text = "".join(
        f"🐕 secret: hunter{i % 15_000}\n" for i in range(20_000)
    )
    docs = [
        *enumerate([*make_edge_case_texts(), many_secrets_text]),
        *[(None, FAKE_SECRET)] * 200,
        (None, "token=nameless"),
    ]
    doc_ids_by_secret = {}
    for doc_id, text in docs:
        for finding in {
            (kind, text[start:end]) for kind, start, end in brute_force(text)
        }:
            doc_ids_by_secret.setdefault(finding, []).append(doc_id)

    def build_expected_row(kind, secret, ids):
        min_doc_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(f"pepper{secret}".encode()).hexdigest()
        return kind, len(secret), digest, len(ids), min_doc_id

    result = find_distinct_secrets(
        with_conflicting_columns(table(spark, docs), "identity"), "pepper"
    )
    assert_rows(
        result,
        [
            build_expected_row(*finding, ids)
            for finding, ids in doc_ids_by_secret.items()
        ],
    )
    assert find_distinct_secrets(table(spark, []), "pepper").isEmpty()


def test_find_distinct_secrets_scans_once_and_shuffles_once(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "sha(string(id)) AS text")
    plan = get_executed_plan(find_distinct_secrets(docs, "pepper"))
    scan_plan = get_executed_plan(with_secrets(docs))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert plan.count("AKIA") == scan_plan.count("AKIA") > 0
