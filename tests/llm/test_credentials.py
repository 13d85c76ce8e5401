"""Test credential spans against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from itertools import groupby

from sitedelta.llm import credentials, queries
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0/Key+" * 3 + "Zz99"
STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "\n",
        "\n\n",
        "😀",
    ],
    *[
        "abc",
        "0123456789ab",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        " user=ann ",
        " pwd=x! ",
        "\n[next]\n",
    ],
    *[
        " db://ann:pw@db.test ",
        " host: db.test ",
        "\ufeff",
        " " * 25,
        "'",
        "\\",
        ";",
        "&",
        "!",
    ],
]


def strong_spans(text):
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(STRONG_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )


def reference_spans(text, max_gap):
    """Return strong spans and weak spans with a nearby counterpart, by comparing all pairs."""
    *rules, scope_end = credentials.CREDENTIAL_PATTERNS
    candidates = strong_spans(text) + [
        (match.start(), rank, rule.kind, match.end())
        for rank, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if rule.kind not in STRONG_RULES and re.search(rule.valid, match[0])
    ]
    boundaries = [match.start() for match in re.finditer(scope_end.pattern, text or "")]

    def is_pair(left, right):
        scopes = {sum(pos < span[0] for pos in boundaries) for span in (left, right)}
        secret_flags = {
            rules[span[1]].role == credentials.SECRET for span in (left, right)
        }
        gap = max(left[0], right[0]) - min(left[3], right[3])
        return len(scopes) == 1 and len(secret_flags) == 2 and gap <= max_gap

    confirmed = [
        s
        for s in candidates
        if not rules[s[1]].weak or any(is_pair(s, o) for o in candidates)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(confirmed)]


def reference_redact(text, max_gap):
    masked = {
        pos
        for _, start, end in reference_spans(text, max_gap)
        for pos in range(start, end)
    }
    runs = groupby(enumerate(text or ""), lambda entry: entry[0] in masked)
    return text and "".join(
        "█" if is_masked else "".join(c for _, c in run) for is_masked, run in runs
    )


def collect_spans(df):
    return sorted(
        ((row.doc_id, list(map(tuple, row.spans))) for row in df.collect()), key=repr
    )


def test_weak_matches_require_nearby_counterpart(spark):
    cases = {
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY * 50}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY * 50,
        ],
        f"checksum {FAKE_SECRET_KEY}": [],
        f"user: ann\n[{'other ' * 20}]\npwd: x1": [],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY_ID],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY_ID],
        "user=ann host=db.test": [],
        "Server=db.test;Uid=ann;Pwd=x!;": ["Server=db.test", "Uid=ann", "Pwd=x!"],
        "user: ann\n[other]\npwd: x1": [],
        "login: ann\npassword: é12": ["login: ann", "password: é12"],
        "see db://ann:pw@db.test/x now": ["db://ann:pw@db.test/x", "ann:pw"],
    }
    spans = dict(
        collect_spans(
            credentials.find_credentials(documents(spark, list(enumerate(cases))))
        )
    )
    assert {
        t: [t[start:end] for _, start, end in spans[n]] for n, t in enumerate(cases)
    } == cases


def test_quoted_and_punctuated_passwords_are_fully_redacted(spark):
    cases = {
        'user=ann password="correct horse battery staple" next': "█ █ next",
        "password=hunter22!Xy9#zz next": "█ next",
        "password=hunter22;x,y'z&w next": "█ next",
        r'{"api_key": "abcdef \" ghi", "n": 1}': '{"█, "n": 1}',
        "user=ann pwd='a b c';x": "█ █;x",
        'user=ann password="my own words"': "█ █",
        'token=abcdef&password="ghijkl m n"&page=2': "█&█&page=2",
        'secret="abcdef!g and no end\nnext "line"': '█ and no end\nnext "line"',
        "So token=abcdef, they said": "So █, they said",
    }
    redacted = credentials.redact_credentials(
        documents(spark, list(enumerate(cases))), "█"
    )
    assert_rows(redacted.select("doc_id", "text"), enumerate(cases.values()))


def test_edge_case_and_random_texts_match_brute_force_scan(spark, rows, as_if_large):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=40)) for _ in range(15 * len(rows))
    ]
    rows = rows + [(n % 200 or None, text) for n, text in enumerate(random_texts)] * 2
    docs = documents(spark, rows)
    expected = sorted(
        ((doc_id, reference_spans(text, 20)) for doc_id, text in rows), key=repr
    )
    assert collect_spans(credentials.find_credentials(docs, reach=20)) == expected
    redacted = credentials.redact_credentials(docs, "█", reach=20)
    assert redacted.columns == docs.columns
    expected = [(doc_id, reference_redact(text, 20), "extra") for doc_id, text in rows]
    assert_rows(redacted.select("doc_id", "text", "spans"), expected)


def test_large_credential_dump_is_fully_scanned_and_redacted(spark):
    docs = documents(spark, [(1, f"é user=ann pwd=x1 {prose(1, 2)}; " * 20_000)])
    assert len(credentials.find_credentials(docs).first().spans) == 40_000
    assert (
        credentials.redact_credentials(docs, "").first().text
        == f"é   {prose(1, 2)}; " * 20_000
    )


def test_corpus_scan_matches_reference_without_python_udfs(
    spark, large_shop_dir, assert_no_python
):
    def build_expected_row(doc_id, text):
        spans = strong_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in STRONG_RULES]
        all_spans = (
            ",".join("%s:%d:%d" % span for span in reference_spans(text, 200))
            if spans
            else ""
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            all_spans,
        )

    result = queries.credential_spans(spark, large_shop_dir)
    rows = read_rows(large_shop_dir, "documents", "doc_id", "text")
    assert_rows(result, [build_expected_row(*row) for row in rows])
    assert_no_python(result)
