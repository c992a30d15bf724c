"""Generated dirty lines: Spark's parse equals a plain, regex-free reading of the field rules."""

from __future__ import annotations

from conftest import lines_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.operators.parse import LOG_FIELDS, parse_access_log

DIGITS = "0123456789"
HEX = DIGITS + "abcdefABCDEF"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER + UPPER.lower()


def _run(s: str, i: int, allowed: str) -> int:
    j = i
    while j < len(s) and s[j] in allowed:
        j += 1
    return j


def ip_of(t: str):
    end = _run(t, 0, HEX + ".:")
    run = t[:end]
    if end < len(t) and t[end] == " " and any(ch in ".:" for ch in run[:-1]):
        return run
    return None


def _stamp_at(t: str, i: int):
    # '[' dd '/' Mon '/' yyyy ':' HH ':' mm ':' ss
    s = t[i : i + 21]
    if len(s) < 21 or s[0] != "[":
        return None
    shape = "[dd/MMM/dddd:dd:dd:dd"
    for ch, kind in zip(s, shape):
        if kind == "d" and ch not in DIGITS:
            return None
        if kind == "M" and ch not in LETTERS:
            return None
        if kind not in "dM" and ch != kind:
            return None
    hh, mm, ss = s[13:15], s[16:18], s[19:21]
    if int(hh) > 23 or int(mm) > 59 or int(ss) > 59:
        return None
    return f"{hh}:{mm}:{ss}"


def time_of(t: str):
    head = t.split('"', 1)[0]
    found = None
    for i, ch in enumerate(head):
        if ch == "[":
            found = _stamp_at(head, i) or found
    return found


def url_of(t: str):
    if '"' not in t:
        return None
    rest = t.split('"', 1)[1]
    m = _run(rest, 0, UPPER)
    if m == 0 or rest[m : m + 2] != " /":
        return None
    start = m + 2
    end = start
    while end < len(rest) and rest[end] not in ' "':
        end += 1
    return rest[start:end]


def _after_second_quote(t: str):
    parts = t.split('"', 2)
    return parts[2] if len(parts) == 3 else None


def status_of(t: str):
    rest = _after_second_quote(t)
    if rest is None:
        return None
    i = 0
    while i < len(rest) and rest[i] not in DIGITS:
        i += 1
    j = _run(rest, i, DIGITS)
    if j - i == 3 and (j == len(rest) or rest[j] == " "):
        return int(rest[i:j]), j
    return None


def resp_time_of(t: str):
    found = status_of(t)
    if found is None:
        return None
    rest = _after_second_quote(t)
    i = found[1]
    if rest[i : i + 1] != " ":
        return None
    i += 1
    if rest[i : i + 1] == "-":
        j = i + 1
    else:
        j = _run(rest, i, DIGITS)
        if j == i:
            return None
    if rest[j : j + 1] != " ":
        return None
    k = _run(rest, j + 1, DIGITS)
    if k == j + 1:
        return None
    if rest[k : k + 1] == "." and k + 1 < len(rest) and rest[k + 1] in DIGITS:
        k = _run(rest, k + 1, DIGITS)
    return float(rest[j + 1 : k])


def expected_fields(value: str) -> tuple:
    t = value[:-1] if value.endswith("\r") else value
    tod = time_of(t)
    status = status_of(t)
    return (
        ip_of(t),
        tod,
        int(tod[:2]) if tod else None,
        url_of(t),
        status[0] if status else None,
        resp_time_of(t),
    )


# Made-up log fragments for the test, many deliberately broken.
ips = st.sampled_from(["172.22.49.26", "10.0.0.1", "2001:db8::1", "::1", "a.", "1.2", "x1.2.3.4", "", "1.2.3.4x"])
idents = st.sampled_from(["", "- - ", "-  "])
stamps = st.sampled_from(
    [
        "[08/Mar/2024:09:15:02 +0800]",
        "[08/Mar/2024:23:59:59 +0000]",
        "[08/Mar/2024:25:15:02 +0800]",
        "[08/Mar/2024:09:61:02 +0800]",
        "[08/Mar/2024 09:15:02 +0800]",
        "[08/M4r/2024:09:15:02 +0800]",
        "[08/Mar/20",
        "[01/Mar/2025:10:00:00 +0000] [01/Mar/2025:11:00:00 +0000]",
        "",
    ]
)
methods = st.sampled_from(["GET", "POST", "get", "DELETE", "", "\x16\x03\x01"])
targets = st.sampled_from(["/", "/a/b/c", "/a?q=x#top", "/Store/Ölkanne/茶", "a/b", "/x\"y", ""])
protocols = st.sampled_from([" HTTP/1.1", "", " HTTP/2.0 extra"])
statuses = st.sampled_from(["200", "404", "2000", "20", "code 200", "-", ""])
byte_counts = st.sampled_from(["156", "-", "", "1x"])
resp_times = st.sampled_from(["10", "0.250", "5.", "", "7ms", "12.5.1"])
endings = st.sampled_from(["", "\r", "\r\r", " "])


@st.composite
def log_lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.text(max_size=40))
    request = f'"{draw(methods)} {draw(targets)}{draw(protocols)}"'
    if draw(st.booleans()) and draw(st.booleans()):
        request = request.rstrip('"')
    tail = " ".join(p for p in (draw(statuses), draw(byte_counts), draw(resp_times)) if p)
    line = f"{draw(ips)} {draw(idents)}{draw(stamps)} {request} {tail}{draw(endings)}"
    cut = draw(st.integers(0, len(line)))
    return line[:cut] if draw(st.integers(0, 5)) == 0 else line


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(log_lines(), min_size=50, max_size=150))
def test_parse_matches_rule_reading(spark, values):
    rows = parse_access_log(lines_frame(spark, values)).orderBy("offset").collect()
    for value, row in zip(values, rows):
        assert tuple(row[f] for f in LOG_FIELDS) == expected_fields(value), repr(value)
