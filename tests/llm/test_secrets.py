"""Secret scans on small texts. All credentials here are made up for the tests."""

from __future__ import annotations

import re
import time

from hypothesis import given
from hypothesis import strategies as st

from tidepool.llm import secrets

ASSIGN = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """The three patterns as they are stated, with their length limits applied afterwards."""
    out = [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    out += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found = re.finditer(ASSIGN, text, re.ASCII | re.IGNORECASE)
    out += [(m.start(), "assign", m.end()) for m in found if len(m[2]) >= 12]
    return sorted(out, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


PIECES = [
    "password", "Token", "api_key", "secret", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5F6G7H8",
    "deadbeefdeadbeef", "0123456789ab", "é", "\n", "+", "x", "KEY", "(", ".",
]


@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_patterns_stay_whatever_the_lexer_adds(text):
    found = [(s, secrets.KINDS[k], e) for s, k, e, _ in secrets.find_secrets(text)]
    assert [f for f in found if f[1] != "literal"] == base_spans(text)
    assert all(0 <= s < e <= len(text) for s, _, e in found)


def literals(text: str) -> list[str]:
    return [text[s:e] for s, e in secrets.assigned_literals(text)]


def test_literals_are_scored_by_the_name_they_reach():
    assert literals('db_credentials = "Zk3.vQ9-pL"') == ["Zk3.vQ9-pL"]
    assert literals('colour = "Zk3.vQ9-pL"') == []
    assert literals('DEFAULT = "Zk3.vQ9-pL"\nclient.password = DEFAULT\n') == ["Zk3.vQ9-pL"]
    assert literals('A = "Zk3.vQ"\nB = A + "9-pLxx"\ndbPassword: B') == ["Zk3.vQ", "9-pLxx"]
    assert literals("password = get_password()") == []
    assert literals("a = b\nb = a\npassword = a") == []


def test_names_stand_for_their_latest_value():
    assert literals('V = "plain"\nV = "Zk3.vQ9-pL"\npassword = V') == ["Zk3.vQ9-pL"]
    assert literals('V = "Zk3.vQ"\nV = V + "9-pLxx"\npassword = V\nV = "other"') == ["Zk3.vQ", "9-pLxx"]
    assert literals("password = V\nV = 'Zk3.vQ9-pL'") == ["Zk3.vQ9-pL"]


def test_types_are_not_values():
    assert literals('host: str = "localhost"\npassword: str = "Zk3.vQ9-pL"') == ["Zk3.vQ9-pL"]
    assert literals('password: Optional[str] = "Zk3.vQ9-pL"\ntoken:str="Yk3.vQ9-pL"') == ["Zk3.vQ9-pL", "Yk3.vQ9-pL"]
    assert literals('host: str = "Zk3.vQ9-pL"\npassword: str\n') == []
    assert literals('options: password = "Zk3.vQ9-pL"') == ["Zk3.vQ9-pL"]


def test_quoted_keys_are_names():
    text = 'config["password"] = "Zk3.vQ9-pL"\nos.environ[\'API_KEY\'] = \'Yk3.vQ9-pL\''
    assert literals(text) == ["Zk3.vQ9-pL", "Yk3.vQ9-pL"]
    assert literals('names = ["a", "password"] = "Zk3.vQ9-pL"') == []


def test_odd_rows_and_redaction(spark):
    rows = [
        (1, None, "a"),
        (1, "", "b"),
        (2, "plain words: nothing here", "c"),
        (3, 'é password = "abcdefghij123456" end', "d"),
        (3, 'é password = "abcdefghij123456" end', "d"),
        (None, "AKIA" + "Q7" * 8 + " " + "w " * 50_000, "e"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, len(r.spans)) for r in secrets.scan(df).collect())
    assert found == [(0, 1), (1, 0), (1, 0), (2, 0), (3, 2), (3, 2)]
    clean = {r.spans: r.text for r in secrets.redact(df).collect()}
    assert clean["a"] is None and clean["c"] == rows[2][1]
    assert clean["d"] == 'é password = "[SECRET]" end'
    assert secrets.scan(df.limit(0)).count() == 0


def test_types_of_any_length_stand_before_the_value():
    """The credentials are made up for the test."""
    many = ", ".join(f"Literal['option {i}']" for i in range(40))
    union = " | ".join(f"Kind{i}[int]" for i in range(30))
    for kind in (f"Annotated[Union[{many}], Field(default=1)]", union, "Map<string, () => Array<string>>", "Callable[[int], str] | None"):
        text = f'host: str = "localhost"\npassword: {kind} = "Zk3.vQ9-pL"\n'
        spans = [text[start:end] for start, kind_, end, _ in secrets.find_secrets(text) if kind_ == 3]
        assert spans == ["Zk3.vQ9-pL"], kind


def test_many_open_types_take_linear_time():
    start = time.process_time()
    secrets.find_secrets("password: list[" * 100_000)
    secrets.find_secrets("password: a | b" * 100_000)
    assert time.process_time() - start < 20
