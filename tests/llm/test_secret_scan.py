"""Tests for secret patterns (against Python's re) and randomness checks. All keys are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import queries, randomness, secret_scan
from duebook.llm.randomness import ALPHABETS
from tests.helpers import frame, collect_in_order, get_physical_plan, rows, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "\N{KELVIN SIGN}",
        "AKIA",
        "QWERTY7",
        "0123abcd",
    ],
    *["=", ":", " = ", '"', "'", " ", "\n", "é", "😀", "x.y/z+w", "secret="],
]
NON_SECRET_TOKENS = [
    "internationalization",
    "4068516892505468",
    "0123456789abcdef0123456789abcdef",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1",
    "deadbeefdeadbeefdeadbeef00000000",
    "org/en/2024/06/some-long-article-title",
    "AbstractSingletonProxyFactoryBean2",
    "MAX_CONNECTIONS_PER_HOST_V2",
]


def reference_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), priority, match.end(group), kind)
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def plainly_redacted(text, spans):
    secret_offsets = {offset for _, start, end in spans for offset in range(start, end)}
    masked = "".join(
        "\ue000" if i in secret_offsets else char for i, char in enumerate(text)
    )
    return re.sub("\ue000+", "[REDACTED]", masked)


def keys(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def flagged_as_random(spark, tokens):
    scan_df = secret_scan.find_secrets(
        documents(spark, [(0, f"see {token}.") for token in tokens])
    )
    return [
        ("random", 4, len(text) - 1) in map(tuple, spans)
        for text, spans in collect_in_order(scan_df, "text", "secrets")
    ]


def test_spans_and_redaction_match_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    texts += [
        "f" * 16,
        "f" * 15,
        "token=secret: abcdefghijklmnop",
        "😀 ".join(texts) * 3,
    ]
    docs = documents(spark, list(enumerate(texts)))
    doc_spans = [
        spans for _, spans in rows(secret_scan.find_secrets(docs), "doc_id", "secrets")
    ]
    assert {span.kind for span in doc_spans[-1]} == set(secret_scan.KINDS)
    for text, spans in zip(texts, doc_spans):
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == reference_spans(text)
    redacted = rows(secret_scan.redact_secrets(docs), "doc_id", "text")
    assert redacted == list(enumerate(map(plainly_redacted, texts, doc_spans)))


def test_assignment_span_excludes_name_and_quotes_and_sorts_first_on_ties(spark):
    docs = documents(spark, [(1, '{"Token": "%s"}' % ("f" * 16))])
    ((spans,),) = collect_in_order(secret_scan.find_secrets(docs), "secrets")
    assert list(map(tuple, spans)) == [("assign", 11, 27), ("hex", 11, 27)]
    assert rows(secret_scan.redact_secrets(docs), "text") == [
        ('{"Token": "[REDACTED]"}',)
    ]


def test_flags_random_keys_in_every_encoding_but_not_ordinary_tokens(spark):
    secrets = [
        key
        for name in ALPHABETS
        for size in (20, 40, 90)
        for key in keys(name, size, 20)
    ]
    flagged = flagged_as_random(spark, NON_SECRET_TOKENS + secrets)
    assert not any(flagged[: len(NON_SECRET_TOKENS)])
    assert np.mean(flagged[len(NON_SECRET_TOKENS) :]) > 0.98


def test_detects_keys_after_prefixes_and_in_paths_exactly_once(spark):
    templates = ["%s", "org/my-team/hooks/%s/send", "production_service_account_%s"]
    cases = [
        (template % key, key)
        for template in templates
        for key in keys("base62", 24, 50)
    ]
    cases += [(key, key) for key in keys("base64", 200, 50)]
    docs = documents(
        spark, [(doc_id, f"é {text}.") for doc_id, (text, _) in enumerate(cases)]
    )
    findings = rows(secret_scan.find_secrets(docs), "doc_id", "text", "secrets")
    detected_once = [
        [key in text[span.start : span.end] for span in spans if span.kind == "random"]
        == [True]
        for (_, key), (_, text, spans) in zip(cases, findings)
    ]
    assert np.mean(detected_once) > 0.98


def test_each_randomness_test_is_calibrated_and_detects_its_target_defect(spark):
    non_random_tokens = {
        "symbols": "a11a1aa1a111aa1a1a11aaa1a11a1a11",
        "classes": "3a81590274618305927461850392741605829374",
        "runs": "5918306274150863927415cfadbecafbdeafcb",
        "serial": "0123456789abcdeffedcba98765432100123",
    }
    tokens = [
        *non_random_tokens.values(),
        *keys("hex", 40, 500),
        *keys("base62", 32, 500),
    ]
    token = F.col("token")
    p_col = randomness.randomness_p_values(
        token, randomness.infer_encoding(token)
    ).alias("p")
    p_values = collect_in_order(
        frame(spark, "token string", zip(tokens)).select(p_col).select("p.*")
    )
    for i, name in enumerate(randomness.TESTS):
        assert p_values[i][i] < 0.001, name
        assert (
            0.01
            < np.mean([row[i] < 0.05 for row in p_values[len(non_random_tokens) :]])
            < 0.08
        ), name


def test_serial_correlation_includes_adjacent_pairs_across_chunks(spark):
    (token,) = keys("base64", 2 * randomness.CHUNK_CHARACTERS + 1, 1)
    ranks = [ALPHABETS["base64"].index(symbol) for symbol in token]
    n = len(token)
    mean = -1 / (n - 1)
    variance = n**2 / ((n - 1) ** 2 * (n - 2))
    z_score = abs(np.corrcoef(ranks, np.roll(ranks, 1))[0, 1] - mean) / math.sqrt(
        variance
    )
    p_values = randomness.randomness_p_values(F.lit(token), F.lit("base64"))
    ((serial_p_value,),) = rows(spark.range(1).select(p_values["serial"]))
    assert serial_p_value == pytest.approx(math.erfc(z_score / math.sqrt(2)), abs=1e-5)


def test_many_false_positives_raise_threshold_only_for_their_length_bucket(spark):
    names = [
        generate_text(seed, 8).title().replace(" ", "")[:20] for seed in range(1500)
    ]
    long_keys = keys("base62", 70, 30)
    thresholds = secret_scan.calibrate_thresholds(
        documents(spark, [(0, " ".join(names + long_keys))])
    )
    assert (
        thresholds["base62/16"] > thresholds["base62/64"] == secret_scan.THRESHOLDS[-1]
    )
    flagged = flagged_as_random(spark, names + long_keys)
    assert sum(flagged[: len(names)]) <= 10 and all(flagged[len(names) :])


@pytest.mark.parametrize(
    ("counts", "threshold"),
    [
        ([700, 200, 70, 20, 7, 2, 10**6], 0.001),
        ([700, 200, 70, 500, 900, 900, 0], 0.03),
        ([0, 0, 0, 1, 0, 0, 0], 0.001),
        ([5, 900, 900, 900, 900, 900, 0], 0.3),
    ],
)
def test_fdr_threshold_excludes_bins_dominated_by_ordinary_tokens(counts, threshold):
    assert secret_scan.select_fdr_threshold(counts, 0.05) == threshold


def test_clean_and_edge_case_rows_pass_through_without_udf_or_shuffle(
    odd_docs, no_docs
):
    scan_df = secret_scan.find_secrets(odd_docs)
    redacted_df = secret_scan.redact_secrets(odd_docs)
    assert collect_in_order(scan_df, "secrets") == [([],)] * len(EDGE_CASE_ROWS)
    assert rows(redacted_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert redacted_df.columns == odd_docs.columns
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(scan_df) + get_physical_plan(redacted_df),
    )
    assert secret_scan.find_secrets(no_docs).collect() == []


def test_query_reports_whole_matches_for_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *TEXT_FRAGMENTS,
        "\x00",
        "\r",
        "\t",
        "\u0301",
        "\ufeff",
        "İ",
        "ſecret",
        "passwd:",
        "-",
        "_",
    ]
    texts = [
        '😀 {"Token": "%s"}' % ("f" * 16),
        None,
        "",
        "token=" + "z" * 11,
        "token=" + "z" * 12,
    ]
    texts += [
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
        "AKIA" + "7" * 16,
        "token=token: " + "z" * 12,
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(1000)]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert findings[0].spans == "assign:4:29,hex:13:29"
    for text, row in zip(texts, findings, strict=True):
        spans = reference_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        kinds = [kind for kind, *_ in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(kinds.count, REFERENCE_PATTERNS)
        )


def test_query_reports_every_sample_document(spark, data_dir, sample_texts):
    findings = queries.secret_findings(spark, data_dir).collect()
    assert sorted(row.doc_id for row in findings) == sorted(sample_texts)
    for row in findings:
        spans = reference_spans(sample_texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == serialized_spans
        )
        kinds = [kind for kind, *_ in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(kinds.count, REFERENCE_PATTERNS)
        )
    assert any("random" in row.spans for row in findings)
