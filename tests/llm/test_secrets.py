"""Tests for secret detection and redaction. All credentials in this file are fake."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm.queries import secret_scan
from loanflow.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secrets_in_text,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import find_pattern_secrets, sha256
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_document_rows, generate_prose

FRAGMENTS = [
    *"token PassWord api_key apiKey ſecret to\N{KELVIN SIGN}en".split(),
    *"AKIA ABCD1234WXYZ deadbeef01234567 short é 😀".split(),
    *"= : \" ' ` + ( ) [ ] , ${x} <a> </a> \\ #define x s w n b".split(),
    *[" ", "\n", '"""', ": |\n ", "://", "@", "var ", " string", "name", "value"],
]


def extract_parsed_secrets(text: str) -> list[tuple[str, str]]:
    parsed = (
        secret
        for secret in find_secrets_in_text(text)
        if secret.kind not in PATTERN_KINDS
    )
    return [(secret.kind, text[secret.start : secret.end]) for secret in parsed]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_matches_are_preserved_regardless_of_parser_output(text):
    findings = find_secrets_in_text(text)
    assert [s[:3] for s in findings if s.kind in PATTERN_KINDS] == find_pattern_secrets(
        text
    )
    assert all(
        0 <= s.start < s.end <= len(text) and 0.5 <= s.score <= 1 for s in findings
    )


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd = "t0p!Sec"',
        "dbPassphrase: str = 't0p!Sec'",
        '{"client_credentials": "t0p!Sec", "user": "ann1234"}',
        "settings['signing.key'] = r't0p!Sec'",
        "export DB_PASS=t0p!Sec",
        "  private-key: t0p!Sec  # rotated monthly",
        'pwd := "t0p!Sec"',
        "'pwd' => 't0p!Sec',",
        '#define WIFI_PASS "t0p!Sec"',
        "ENV ADMIN_PWD t0p!Sec",
        "<dbPassword>t0p!Sec</dbPassword>",
        'props.put("ssl.keystore.pwd", "t0p!Sec");',
        'client.setPassword("t0p!Sec")',
        'url = "Server=db;Uid=ann;Pwd=t0p!Sec;Port=1"',
        "run --auth-pwd=t0p!Sec --verbose",
        'PRIVATE_KEY = (\n    """t0p!Sec"""\n)',
        '{"password":\n    "t0p!Sec"}',
        '- name: DB_PASSWORD\n  value: "t0p!Sec"',
        '<add key="pwd" value="t0p!Sec"/>',
        'char pwd[] = "t0p!Sec";',
        'char pwd[32] = "t0p!Sec";',
        'var pwd string = "t0p!Sec"',
        'user, pwd = "ann!1234", "t0p!Sec"',
        "see postgres://ann:t0p!Sec@db/x",
        "connect(pwd=t0p!Sec)",
    ],
)
def test_detects_secrets_across_assignment_syntaxes(text):
    assert extract_parsed_secrets(f"😀 é\n{text}\nIt's the end.") == [
        ("literal", "t0p!Sec")
    ]


@pytest.mark.parametrize(
    "template, secret",
    [
        ("password: {}\nport: 1", "t0p!Sec&more9"),
        ("password: {}\r\nport: 1", "t0p!Sec and more9"),
        ("[db]\npwd = {}  ; rotated monthly", "t0p!Sec & m#re"),
        ("- passphrase: {} # old", "t0p!Sec horse\tstaple"),
        ("pwd: {} user: ann", "t0p!Sec"),
        ("Password: {} was all that the note said.", "t0p!Sec"),
        ("DB_PASS={} ./run now", "t0p!Sec"),
        ("export DB_PASS={}; run", "t0p!Sec?a,b<9>"),
        (
            "tls:\n  private_key: |\n    {}\n  port: 1",
            "-----BEGIN-----\n    bWFkZSB1cA==\n    ---",
        ),
    ],
)
def test_extracts_complete_config_values_and_multiline_blocks(template, secret):
    assert extract_parsed_secrets(template.format(secret)) == [("literal", secret)]


@pytest.mark.parametrize(
    "text, literals",
    [
        ('a = "t0p!Sec"\nb = a\npwd = b', ["t0p!Sec"]),
        ('a = "t0p"; b = "!Sec"\npwd = a + b', ["t0p", "!Sec"]),
        ('a = "t0p"; b = "!Sec"\npwd = a+b', ["t0p", "!Sec"]),
        ('PART=t0p!Sec\nAUTH="${PART}"', ["t0p!Sec"]),
        ('a = "0ld!One"\na = "t0p!Sec"\npwd = a\na = "n3w!One"', ["t0p!Sec"]),
        ('a = "t0p!Sec"\na = read()\npwd = a', []),
        ('a = "t0p!Sec"\na: str = read()\npwd = a', []),
        ('a = "t0p!Sec"\nvar a string = read()\npwd = a', []),
        ('a = "t0p!Sec"\ntitle = a', []),
    ],
)
def test_detects_secrets_through_constant_propagation(text, literals):
    assert extract_parsed_secrets(text) == [
        ("propagated", literal) for literal in literals
    ]


PLAIN_NAMES = ["left", "right", "title"]
SENSITIVE_NAMES = ["db_pwd", "clientCredentials"]
NAMES = st.sampled_from(PLAIN_NAMES + SENSITIVE_NAMES)
STATEMENTS = st.tuples(
    st.sampled_from(
        ["{} = ", "const {} = ", "{} := ", "{}: str = ", "var {} string = "]
    ),
    NAMES,
    st.lists(NAMES | st.sampled_from(['"t0!"', "'Zx9'", '"t0p!Sec"']), max_size=3),
)


def render_and_simulate_program(statements) -> tuple[str, set[tuple[int, int]]]:
    """Return the program source and the spans of literals that flow into sensitive variables."""
    text, variables, leaked_spans = "", {}, set()
    for template, name, operands in statements:
        text, spans = text + template.format(name), []
        operands = [
            operand
            for operand in operands
            if operand in variables or operand[0] in "\"'"
        ]
        for i, operand in enumerate(operands):
            text += " + " * bool(i) + operand
            spans += variables.get(
                operand, [(len(text) - len(operand) + 1, len(text) - 1)]
            )
        text += ";\n" if operands else "read();\n"
        variables[name] = spans
        if name in SENSITIVE_NAMES and sum(end - start for start, end in spans) >= 6:
            leaked_spans |= set(spans)
    return text, leaked_spans


@settings(deadline=None, max_examples=500)
@given(st.lists(STATEMENTS, min_size=3, max_size=9))
def test_detected_literals_match_simulated_execution(statements):
    text, leaked_spans = render_and_simulate_program(statements)
    assert [
        (secret.start, secret.end) for secret in find_secrets_in_text(text)
    ] == sorted(leaked_spans)


@pytest.mark.parametrize(
    "text",
    [
        'pwd_file = "/etc/app/Pw1.txt"',
        'pwd = "<your password>"',
        'pwd = "********"',
        'pwd = os.environ["DB_PWD1"]',
        'pwd = get_pwd("Prod-1!")',
        'pwd = "${FROM_VAULT}"',
        "pwd = user_input",
        'if pwd == "t0p!Sec": pass',
        'monkey = "t0p!Sec"',
        '- name: GREETING\n  value: "t0p!Sec"',
        '"auth":\n  "User-1!": 3',
        "https://example.org:8080/a@b and db://ann:${PWD}@host",
        'check_pwd("Enter it: 3 tries!")',
        "The key: patience. My secret: nobody knows, and it's fine.",
    ],
)
def test_ignores_placeholders_lookups_and_prose(text):
    assert find_secrets_in_text(text) == []


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in [
        *"""a=" a= x+ ' <a> ${ \\ a- A""".split(),
        "a = a + a\n",
        '"a" ',
        "\n",
    ]:
        find_secrets_in_text(f"a = 'Zz1!'\npwd = {fragment * 20_000}1\npwd = a")
    for fragment in ["a,", "a;", " a: |\n", "://a:", "a=a&", "a: b c ", "a: b c d.\n"]:
        find_secrets_in_text(f"pwd: a\n{fragment * 20_000}")
    assert time.process_time() - start_time < 20


def test_scans_edge_case_and_long_texts_without_truncation(odd_docs, table):
    text = f"{generate_prose(0, 70_000, 'ru')} AKIAABCDEFGH1234"
    docs = odd_docs.unionByName(
        table([(text,)], "text string"), allowMissingColumns=True
    )
    findings = [
        row.secrets for row in find_secrets(docs).collect() if row.secrets != []
    ]
    access_key_finding = ("access", len(text) - 16, len(text), 1.0, None)
    assert findings == [[("hex", 0, 3000, 1.0, None)], [access_key_finding]]


def test_redaction_changes_only_the_secrets(table, with_clashes, no_docs):
    hex_key = "0123456789abcdef" * 2
    before = [
        (1, f'é token = "{hex_key}" x\na = "t0p!Sec"\npwd = a'),
        (None, None),
        (2, ""),
    ]
    after = [(1, 'é token = "[REDACTED]" x\na = "[REDACTED]"\npwd = a'), *before[1:]]
    docs, expected = (
        with_clashes(table(to_document_rows(r * 2), DOCUMENTS_SCHEMA))
        for r in (before, after)
    )
    assert_same_rows(redact_secrets(docs), expected)
    assert find_secrets_in_text(after[0][1]) == []
    assert redact_secrets(no_docs).collect() == []


def test_assignment_span_starts_at_sensitive_keyword(spark, table, root):
    texts = [
        '😀 my_Token": "abcd1234" secret=short',
        f"passwd=AKIA{'A' * 12}.{'f' * 32}",
    ]
    root.write(
        "documents.parquet",
        table(to_document_rows(list(enumerate(texts))), DOCUMENTS_SCHEMA),
    )
    first = "assign:5:22"
    second = "assign:0:56,access:7:23,hex:24:56"
    assert_same_rows(
        secret_scan(spark, root.location),
        [(0, 1, 0, 0, sha256(first), first), (1, 1, 1, 1, sha256(second), second)],
    )


def test_sample_corpus_scan_matches_brute_force_without_shuffle(
    spark, sample_book, sample_rows
):
    report = secret_scan(spark, sample_book)
    assert "Exchange" not in get_physical_plan(report)
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for document in sample_rows("documents"):
        row, findings = rows_by_id.pop(document["doc_id"]), find_pattern_secrets(
            document["text"]
        )
        spans = [":".join(map(str, secret)) for secret in findings]
        counts = [
            sum(secret[0] == kind for secret in findings) for kind in PATTERN_KINDS
        ]
        assert row[1:5] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(row.spans.split(","))
    assert not rows_by_id
