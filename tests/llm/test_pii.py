"""Finding and redacting personal data. Every address and number here is made up for the tests."""

import hashlib
import random
from statistics import fmean

from creditloom.llm import queries
from creditloom.llm.pii import SpanModel, redact_pii, with_pii_spans
from creditloom.llm.pii_examples import generate_synthetic_examples
from tests.helpers import rows_of
from tests.llm.brute_force import find_strict_spans
from tests.llm.corpora import EDGE_CASE_TEXTS

CARD_NUMBER = "4111111111111111"
DIGEST = hashlib.sha1(b"made up").hexdigest()


def collect_certain_spans(docs, model) -> list[set]:
    rows = rows_of(with_pii_spans(docs, model).select("doc_id", "spans"))
    return [{tuple(span[:3]) for span in spans if span.is_certain} for _, spans in rows]


def test_certain_spans_match_brute_force(corpus, span_model):
    rng = random.Random(0)
    fragments = [
        *"0129.. -+@_a(🙂\n",
        "255",
        "256",
        "1.2.3.4",
        "a@b.c",
        CARD_NUMBER,
        "+44 20 7946 0958",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        f"{'0' * 30}1.2.3.4.5.6.7.999",
        "4111-1111 1111-1111",
        *fuzz_texts,
    ]
    assert collect_certain_spans(corpus(texts), span_model) == [
        set(find_strict_spans(text)) for text in texts
    ]


def test_handles_very_long_tokens_and_many_spans(corpus, span_model):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "1-" * 50_000,
        "x@" + "y." * 50_000 + "z",
        "é a@b.c " * 20_000,
    ]
    assert [
        len(spans) for spans in collect_certain_spans(corpus(texts), span_model)
    ] == [0, 0, 0, 1, 20_000]
    assert (
        redact_pii(with_pii_spans(corpus(texts[-1:]), span_model)).first().text
        == "é [EMAIL] " * 20_000
    )


def test_classifies_ambiguous_spans_by_context_and_format(corpus, span_model):
    redactions = {
        "﻿🙂 ann@example.org,﻿ 10.0.0.1\n": "﻿🙂 [EMAIL],﻿ [IP]\n",
        "Mail zoé.b@example.org or joe [at] example [dot] com today": "Mail [EMAIL] or [EMAIL] today",
        f"Both {CARD_NUMBER} 5555555555554444 were stolen": "Both [CARD] [CARD] were stolen",
        "My card number 4111111111111112 has a typo": "My card number [CARD] has a typo",
        f'Set token = "{DIGEST}" or use ghp_{DIGEST[:36]}': 'Set token = "[SECRET]" or use [SECRET]',
        "Please call 2025550143 or (202) 555-0199.": "Please call [PHONE] or [PHONE].",
        "Ring +1 (202) 555-0143 from 2001:db8:85a3::8a2e:370:7334": "Ring [PHONE] from [IP]",
    }
    non_pii_texts = [
        "Your order 2025550143 has tracking number 4111111111111112.",
        f"The sign read 4111111111111112 until commit {DIGEST} changed it.",
        "Version 2.0.1500.3000 came out on 2021-03-14 at 10:15:20.",
        "It cost 12 500 000 EUR in 1998-2004, and pi is 3.1415926535897932.",
    ]
    actual = rows_of(
        redact_pii(
            with_pii_spans(corpus([*redactions, *non_pii_texts, None]), span_model)
        )
    )
    assert [row[1] for row in actual] == [*redactions.values(), *non_pii_texts, ""]


def test_model_has_high_precision_and_recall_on_unseen_examples(spark, span_model):
    examples = generate_synthetic_examples(spark, 1500, seed=7).withColumnRenamed(
        "spans", "true"
    )
    rows = with_pii_spans(examples, span_model).collect()
    is_correct = [
        span[:3] in row.true
        for row in rows
        for span in row.spans
        if not span.is_certain
    ]
    is_detected = [
        true_span in [span[:3] for span in row.spans]
        for row in rows
        for true_span in row.true
    ]
    assert fmean(is_correct) > 0.98 and fmean(is_detected) > 0.95


def test_detects_injected_pii_and_ignores_hard_negatives(
    corpus, sample_texts, span_model
):
    expected_counts = {
        "5555.5555.5555.4444": 1,
        "(202) 555-0199": 1,
        "kim [at] example [dot] org": 1,
        f"key: {DIGEST}": 1,
    }
    expected_counts |= {
        "5555555555554445": 0,
        "5555-5555-5555-4443": 0,
        "2019-11-05": 0,
        "12 500 000": 0,
        DIGEST: 0,
    }
    non_pii_texts = [
        text
        for text in sample_texts.values()
        if " " in text and not set(text) & set("@0123456789")
    ]
    injections = list(zip(non_pii_texts, list(expected_counts) * 40))
    actual = rows_of(
        with_pii_spans(
            corpus([text.replace(" ", f" {value} ", 1) for text, value in injections]),
            span_model,
        )
    )
    assert (
        len(actual) == 360
        and fmean(
            len(row[2]) == expected_counts[value]
            for row, (_, value) in zip(actual, injections)
        )
        > 0.99
    )


def test_model_round_trips_through_save_and_load(spark, span_model, tmp_path):
    span_model.save(spark, str(tmp_path))
    assert SpanModel.load(spark, str(tmp_path)).probability_sql(
        "x"
    ) == span_model.probability_sql("x")


def test_pii_counts_and_digests_match_brute_force_on_sample_data(
    spark, medium_dir, sample_texts
):
    for row in queries.personal_data(spark, medium_dir).collect():
        text = sample_texts[row.doc_id]
        spans = find_strict_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or sum(map(str.isdigit, text)) > 2 or "@" in text
