"""Secret scanning tests: strong patterns always match; weak ones need a nearby complementary match.

All credentials are fake and grant no access.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from spokeline.llm import queries
from spokeline.llm.credentials import find_secrets
from tests.llm.corpus import (
    row_multiset,
    with_ids,
    edge_case_documents,
    create_df,
    write_corpus,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_findings(text: str | None) -> tuple:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT, text or "", re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind in matches_by_kind
        for match in matches_by_kind[kind]
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda x: x[1])
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_strong_findings_match_reference_scan(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n\n",
    ]
    fragments += [
        "0123abcd",
        "AKIA",
        "MADEUP0",
        ACCESS_ID,
        "user=ann",
        "http://x.example",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts += ['token=secret="madeupmadeup"', "0123456789abcdef " * 3000]
    documents = (
        with_ids(texts)
        + with_ids(texts[:5])
        + [(None, texts[0])]
        + edge_case_documents()
    )
    scan_df = queries.secret_scan(spark, write_corpus(tmp_path, documents=documents))
    expected = Counter(
        (row[0], *reference_secret_findings(row[1])) for row in documents
    )
    assert row_multiset(scan_df.drop("spans")) == expected
    for row in scan_df.collect():
        strong_spans = [
            span for span in row.spans.split(",") if re.match("assign|access|hex", span)
        ]
        assert (
            hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
            == row.base_sha256
        )


def test_assignment_spans_start_at_key_name_and_sort_by_offset(spark, tmp_path):
    cases = {
        '😀 Token" : "madeupmadeup"': "assign:2:24",
        "token=madeupmadeu": "",
        "secret=0123456789abcdef": "assign:0:23,hex:7:23",
        f"api_key={ACCESS_ID}": "assign:0:28,access:8:28",
        "0123456789abcdefapikey=madeupmadeup": "hex:0:17,assign:16:35",
        "pwd=tulip user=token=madeupmadeup": "passphrase:4:9,assign:15:33,account:15:33",
    }
    scan_df = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=with_ids(cases))
    )
    assert row_multiset(scan_df, "doc_id", "spans") == Counter(with_ids(cases.values()))


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    secret_key = "MadeUp/Key" * 4
    cases = {
        "user=ann": [],
        "pwd=tulip": [],
        secret_key: [],
        "user=ann host=db.example": [],
        "user=ann pwd=tulip": ["ann", "tulip"],
        "😀 postgres://db.example/x\npwd: tulip": ["postgres://db.example/x", "tulip"],
        f"{ACCESS_ID} {secret_key}": [ACCESS_ID, secret_key],
        "user=ann\n\npwd=tulip": [],
        "[one]\nuser=ann\n[two]\npwd=tulip": [],
        f"user=ann{' ' * 196}pwd=tulip": ["ann", "tulip"],
        f"pwd=tulip{' ' * 196}user=ann": [],
        "login=ann password=madeupmadeup": ["ann", "madeupmadeup"],
        "https://x.example/0123456789abcdef": ["0123456789abcdef"],
        "postgres://ann:tulip@db.example:5432/x": ["ann", "tulip", "db.example:5432"],
        "😀 a://:one@x.example b://bo:two@[::1]": [
            "one",
            "x.example",
            "bo",
            "two",
            "[::1]",
        ],
        "https://ann@x.example http://x.example:8080/a@b http://x.example:80": [],
        "mysql://db.example/x?user=ann&password=tulip": [
            "mysql://db.example/x",
            "ann",
            "tulip",
        ],
        "dbUser: ann\ndbPassword: tulip": ["ann", "tulip"],
        "User Id=ann;Password=tulip;": ["ann", "tulip"],
        "abuser: ann COMPASS: north": [],
    }
    texts = list(cases)
    actual = {
        texts[row.doc_id]: [
            texts[row.doc_id][span.start : span.end] for span in row.findings
        ]
        for row in find_secrets(create_df(spark, with_ids(texts))).collect()
    }
    assert actual == cases
