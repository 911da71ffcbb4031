"""Tests for secret scanning against a reference implementation of the base rules."""

import hashlib
import random
import re

from loanloom.llm.jobs import secret_report
from tests.llm.corpus import documents, generate_text

# All credentials in this file are fake test values.
COPIED, OWN, PASSED_ON = (
    hashlib.sha1(name).hexdigest() for name in (b"copied", b"own", b"passed on")
)
ACCESS_KEY = "AKIA" + "Q7W3E5R2T6Y4U8I9"
COPIED_TOKEN = "glpat-" + "Zq8Lm3Xv7Rt1Kp5Wn9Yh"
OWN_TOKEN = "glpat-" + "Hy2Nw6Pk4Tr0Vx8Ml3Qz"
FRAGMENTS = [
    *"Token ſecret API_KEY passwd = : ' 😀 abc AKIA".split(),
    " = ",
    '"',
    " ",
    "\n",
    ACCESS_KEY,
    OWN,
]
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_base_spans(text):
    matches = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def documents_with_source(spark):
    rows = [
        (n, f"{COPIED} {COPIED_TOKEN}" + " again" * n, f"owner {n % 3}")
        for n in range(6)
    ]
    rows += [(10 + n, f"é {OWN} and {OWN_TOKEN}.", None) for n in range(6)]
    rows += [(20 + n, PASSED_ON + " again" * n, f"owner {n}") for n in range(3)] * 2
    return documents(
        spark,
        [*rows, (30, "password: changeme", "a"), (31, None, "a"), (32, "", "a")],
        ", source string",
    )


def test_reported_base_spans_match_reference(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        f'{generate_text(1, 100_000)} token = "{OWN}"',
        f"{OWN} " * 3000,
    ]
    rows = [(doc_id, text, "owner") for doc_id, text in enumerate(texts)]
    documents(spark, rows, ", source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, text in zip(
        sorted(secret_report(spark, str(tmp_path)).collect()), texts, strict=True
    ):
        expected_spans = reference_base_spans(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind, *_ in BASE_RULES] == [
            ",".join(expected_spans).count(kind) for kind, *_ in BASE_RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("live:")
        ] == expected_spans
