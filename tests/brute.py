"""A plain-Python, row-at-a-time model of line normalization, masking and classification.

It is written independently of the Spark code, straight from the rules the
library documents, and serves as the brute-force check in the tests: the
Spark jobs must give the same records for the same lines.
"""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc
WHITE = "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

MESSAGE_KEYS = ["message", "textPayload", "log", "msg"]
SEVERITY_KEYS = ["severity", "level", "logLevel"]
SUBJECT_KEYS = ["user", "uid", "principal", "userId", "email"]
OUTCOME_KEYS = ["status", "result", "outcome", "exit_code"]

IP = r"(?<![A-Za-z0-9_])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![A-Za-z0-9_])"
TOKEN = r"(?i)(bearer|token|apikey|secret)[:=]\s*[a-zA-Z0-9\-_./]{8,}"

MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def strip(value: str) -> str:
    if value.startswith("\ufeff"):
        value = value[1:]
    return value.strip(WHITE)


def _no_dupes(pairs):
    return dict(pairs)


def parse_object(text: str):
    """The object when ``text`` is exactly one JSON object, else None."""
    try:
        v = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _reject(name):
    raise ValueError(name)


def get_path(obj, dotted):
    cur = obj
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _MISSING
        cur = cur[part]
    return cur


_MISSING = object()


def first_string(obj, paths):
    for p in paths:
        v = get_path(obj, p)
        if isinstance(v, str):
            return v
    return None


def json_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


RFC3339 = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$")
RFC2822 = re.compile(r"^(?:([A-Za-z]{3}),\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
                     r"([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\s+([+-])([0-9]{2})([0-9]{2})$", re.ASCII)


def parse_rfc3339(s):
    m = RFC3339.match(s)
    if not m:
        return None
    frac = m.group(1) or ""
    base = s[:19].replace("t", "T").replace(" ", "T")
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(2)
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if zone in ("Z", "z"):
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (t.replace(microsecond=micros) - off).replace(tzinfo=UTC)


def parse_rfc2822(s):
    m = RFC2822.match(s)
    if not m:
        return None
    wd, day, mon, year, hh, mm, ss, sign, oh, om = m.groups()
    month = MONTHS.get(mon.lower())
    if month is None:
        return None
    try:
        local = dt.datetime(int(year), month, int(day), int(hh), int(mm), int(ss or 0))
    except ValueError:
        return None
    if wd and wd.lower() != local.strftime("%a").lower():
        return None
    off = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return (local - off).replace(tzinfo=UTC)


def parse_digits(s):
    if not s or not all("0" <= c <= "9" for c in s) or len(s) > 19:
        return None
    n = int(s)
    if n > 9_223_372_036_854_775_807:
        return None
    try:
        if n > 10_000_000_000:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=n)
    except OverflowError:
        return None


def parse_ts(s):
    if s is None:
        return None
    for f in (parse_rfc3339, parse_rfc2822, parse_digits):
        v = f(s)
        if v is not None:
            if v.year < 1 or v.year > 9999:
                return None
            return v
    return None


SYSLOG = re.compile(r"^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2})")


def parse_text_ts(line, as_of):
    m = SYSLOG.match(line)
    if m:
        month = MONTHS.get(m.group(1).lower())
        if month is not None:
            def at(y):
                try:
                    return dt.datetime(y, month, int(m.group(2)), int(m.group(3)), int(m.group(4)),
                                       int(m.group(5)), tzinfo=UTC)
                except ValueError:
                    return None
            this = at(as_of.year)
            if this is not None and this > as_of + dt.timedelta(days=1):
                return at(as_of.year - 1)
            if this is not None:
                return this
    return parse_rfc3339(line.split(" ", 1)[0])


def text_severity(msg):
    up = msg.upper()
    if "ERROR" in up or "FAIL" in up:
        return "ERROR"
    if "WARN" in up:
        return "WARNING"
    return "INFO"


def record(value: str, profile: dict, as_of: dt.datetime) -> dict:
    """The normalized record of one line under a profile (dict with the record fields)."""
    s = strip(value)
    if s == "":
        return malformed(value, "plaintext_fallback", as_of)
    if s[0] == "{":
        obj = parse_object(s)
        if obj is None:
            return malformed(value, "json_configurable", as_of)
        msg = first_string(obj, ([profile["message_field"]] if profile.get("message_field") else []) + MESSAGE_KEYS)
        if msg is None:
            msg = json_text(obj)
        sev = first_string(obj, ([profile["severity_field"]] if profile.get("severity_field") else []) + SEVERITY_KEYS)
        src = first_string(obj, [profile["source_field"]]) if profile.get("source_field") else None
        ts = parse_ts(first_string(obj, [profile.get("timestamp_field") or "timestamp"]))
        meta = {}
        for k, p in profile.get("metadata_paths") or []:
            v = get_path(obj, p)
            if v is not _MISSING:
                meta[k] = json_text(v)
        return dict(timestamp=ts or as_of, message=msg, severity=sev, source=src,
                    subject_id=first_string(obj, SUBJECT_KEYS), outcome=first_string(obj, OUTCOME_KEYS),
                    metadata=meta, raw="streamed_json", original_format="json_configurable",
                    quality="Success" if ts else "PartialTimestamp", redactions=[])
    ts = parse_text_ts(s, as_of)
    return dict(timestamp=ts or as_of, message=s, severity=text_severity(s), source="local_file",
                subject_id=None, outcome=None, metadata={}, raw=value, original_format="plaintext_fallback",
                quality="Success" if ts else "PartialTimestamp", redactions=[])


def malformed(value, fmt, as_of):
    return dict(timestamp=as_of, message="Malformed line skipped", severity="WARN", source="sentry_watcher",
                subject_id=None, outcome="Failure", metadata={}, raw=value, original_format=fmt,
                quality="Malformed", redactions=[])


def mask_steps(mask_ips: bool, patterns):
    steps = []
    if mask_ips:
        steps.append((re.compile(IP, re.ASCII), "[REDACTED_IP]", "IP Masking"))
    steps.append((re.compile(TOKEN, re.ASCII), r"\1: [REDACTED]", "Security Token Masking"))
    for p in patterns:
        rx = re.compile(p, re.ASCII)
        steps.append((rx, r"\1: [REDACTED]" if rx.groups else "[REDACTED_SENSITIVE]", "Security Token Masking"))
    return steps


def mask(text, steps):
    counts = {}
    for rx, rep, reason in steps:
        text, n = rx.subn(rep, text)
        counts[reason] = counts.get(reason, 0) + n
    return text, counts


def redact(rec: dict, steps) -> dict:
    out = dict(rec)
    total = {}
    out["message"], c = mask(rec["message"], steps)
    for k, v in c.items():
        total[k] = total.get(k, 0) + v
    meta = {}
    for k, v in rec["metadata"].items():
        meta[k], c = mask(v, steps)
        for r, n in c.items():
            total[r] = total.get(r, 0) + n
    out["metadata"] = meta
    if rec["raw"] != "streamed_json":
        out["raw"], _ = mask(rec["raw"], steps)
    out["redactions"] = [(r, total[r]) for r in ("IP Masking", "Security Token Masking") if total.get(r, 0) > 0]
    return out


def classify(rec: dict, rules) -> int | None:
    """``rules``: (rule_no, target_field, pattern) of enabled rules."""
    ordered = sorted(rules)
    if rec["redactions"]:
        for n, target, _ in ordered:
            if target == "redactions":
                return n
    for n, target, pattern in ordered:
        if target == "redactions" or pattern is None:
            continue
        if target == "severity":
            v = rec["severity"]
        elif target == "status":
            v = rec["metadata"].get("status")
        elif target == "raw":
            v = rec["raw"]
        else:
            v = rec["message"]
        if re.search(pattern, v or "", re.ASCII):
            return n
    return None
