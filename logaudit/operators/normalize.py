"""Normalization of raw log lines into audit records.

A line is routed by its first character after one byte-order mark and
surrounding white space: empty is *blank*, ``{`` is *JSON*, anything else is
*text*. JSON lines that parse in full as one object become records through a
field profile; text lines become records with a keyword-guessed severity;
blank lines and JSON that does not parse become dead-letter records. The
three branches are one projection over the input, so a table of lines is
read once and no row is ever dropped or duplicated.

Everything here is a narrow transformation (no shuffle). The JSON text is
parsed once per line into a VARIANT; every field lookup then reads that
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import jsonpath as J
from ..functions import text as X
from ..functions import timestamps as TS
from ..options import Profile

# Default lookup order for the message, severity, subject and outcome fields.
MESSAGE_KEYS = ["message", "textPayload", "log", "msg"]
SEVERITY_KEYS = ["severity", "level", "logLevel"]
SUBJECT_KEYS = ["user", "uid", "principal", "userId", "email"]
OUTCOME_KEYS = ["status", "result", "outcome", "exit_code"]

MALFORMED_MESSAGE = "Malformed line skipped"
MALFORMED_SEVERITY = "WARN"
MALFORMED_SOURCE = "sentry_watcher"
MALFORMED_OUTCOME = "Failure"
TEXT_SOURCE = "local_file"

# Working columns added by ``route_lines``; dropped again by the normalizers.
_STRIPPED = "_la_stripped"
_ROUTE = "_la_route"
_OBJ = "_la_obj"
_WRAPPED = "_la_wrapped"
_WORK = [_STRIPPED, _ROUTE, _OBJ, "_la_profile"]


def empty_metadata() -> Column:
    return F.create_map().cast(S.METADATA)


def empty_redactions() -> Column:
    return F.array().cast(S.REDACTIONS)


def _null_str() -> Column:
    return F.lit(None).cast("string")


def route_lines(lines: DataFrame, value_col: str = "value", json_only_col: str | None = None) -> DataFrame:
    """Add the stripped line, its route and, for JSON lines, the parsed object.

    The route is ``blank``, ``json``, ``text`` or ``malformed`` (a JSON line
    that is not exactly one object). The object column is NULL unless the
    route is ``json``. Rows flagged by ``json_only_col`` come from a JSON
    framing (array elements, JSON values): anything but an object there is
    malformed.
    """
    stripped = X.strip_line(F.col(value_col))
    staged = lines.withColumns({_STRIPPED: stripped})
    route = X.route(F.col(_STRIPPED))
    # parse once into its own column; the checks below read it several times
    staged = staged.withColumns({_ROUTE: route,
                                 _WRAPPED: F.when(route == X.ROUTE_JSON, J.wrap_exact(F.col(_STRIPPED)))})
    obj = J.first_element(J.exact_or_null(F.col(_WRAPPED), F.col(_STRIPPED)))
    # a text that starts with '{' and parses as exactly one value is an object
    bad = (F.col(_ROUTE) == X.ROUTE_JSON) & obj.isNull()
    if json_only_col is not None:
        bad = bad | (F.coalesce(F.col(json_only_col), F.lit(False)) & (F.col(_ROUTE) != X.ROUTE_JSON))
    staged = staged.withColumns({_OBJ: obj, _ROUTE: F.when(bad, F.lit("malformed")).otherwise(F.col(_ROUTE))})
    return staged.drop(_WRAPPED)


def metadata_from(obj: Column, paths) -> Column:
    """A string map of profile-mapped fields; a missing path adds no key."""
    return metadata_map(paths, [J.json_text_at(obj, p) for _, p in paths])


def metadata_map(paths, values: list[Column]) -> Column:
    """The metadata of a record from the values found at ``paths``, in the same order."""
    if not paths:
        return empty_metadata()
    entries = [F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), v.alias("value"))) for (k, _), v in zip(paths, values)]
    kept = F.array_compact(F.array(*entries))
    return F.coalesce(F.map_from_entries(kept), empty_metadata()).cast(S.METADATA)


def identity_from(obj: Column) -> tuple[Column, Column]:
    """(subject_id, outcome): the first top-level JSON string among fixed keys."""
    return J.first_string(obj, SUBJECT_KEYS), J.first_string(obj, OUTCOME_KEYS)


def _with_first(path: str | None, defaults: list[str]) -> list[str]:
    return ([path] if path else []) + defaults


def text_severity(up: Column) -> Column:
    """ERROR for ERROR or FAIL, WARNING for WARN, else INFO, in a message in upper case."""
    return (
        F.when(up.contains("ERROR") | up.contains("FAIL"), F.lit("ERROR"))
        .when(up.contains("WARN"), F.lit("WARNING"))
        .otherwise(F.lit("INFO"))
    )


def malformed_fields(route: Column, raw: Column, as_of: Column) -> dict[str, Column]:
    """The dead-letter record of a blank line or a JSON line that does not parse."""
    return {
        "timestamp": as_of,
        "message": F.lit(MALFORMED_MESSAGE),
        "severity": F.lit(MALFORMED_SEVERITY),
        "source": F.lit(MALFORMED_SOURCE),
        "subject_id": _null_str(),
        "outcome": F.lit(MALFORMED_OUTCOME),
        "metadata": empty_metadata(),
        "raw": raw,
        "original_format": F.when(route == X.ROUTE_BLANK, F.lit(S.FORMAT_TEXT)).otherwise(F.lit(S.FORMAT_JSON)),
        "quality": F.lit(S.MALFORMED),
        "redactions": empty_redactions(),
    }


def _record_columns(route: Column, branches: list[tuple[str, dict[str, Column]]]) -> list[Column]:
    out = []
    for name in S.RECORD_FIELDS:
        expr = None
        for r, fields in branches:
            expr = F.when(route == r, fields[name]) if expr is None else expr.when(route == r, fields[name])
        out.append(expr.cast(S.RECORD_SCHEMA[name].dataType).alias(name))
    return out


def _passthrough(df: DataFrame, value_col: str) -> list[str]:
    return [c for c in df.columns if c not in _WORK and c not in S.RECORD_FIELDS and c != value_col]


# Staged per-route field columns. Each is computed once, in its own projection,
# and the record columns then only choose between them.
_JSON_COLS = {f: f"_la_j_{f}" for f in ("message", "severity", "source", "ts_text", "subject_id", "outcome",
                                         "metadata")}
_JSON_TS = "_la_j_ts"
_TEXT_TS = "_la_t_ts"
_TEXT_UPPER = "_la_t_upper"
_FIELDS = "_la_fields"


def _staged(routed: DataFrame, profiles: dict[str, Profile] | Profile, profile_col: str | None,
            as_of: Column, text_timestamps: bool, accept_numbers: bool = False) -> DataFrame:
    is_json = F.col(_ROUTE) == X.ROUTE_JSON
    routed = routed.withColumns({_FIELDS: J.fields_of(F.col(_OBJ))})
    named = {None: profiles} if isinstance(profiles, Profile) else dict(sorted(profiles.items()))
    fields = {name: json_raw_fields(F.col(_OBJ), J.Fields(F.col(_FIELDS)), prof, accept_numbers) for name, prof in named.items()}

    def pick(per_profile: dict[str | None, Column]) -> Column:
        if None in per_profile:
            return per_profile[None]
        expr = None
        for name, value in per_profile.items():
            cond = F.col(profile_col) == name
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    cols = {c: F.when(is_json, pick({name: f[field] for name, f in fields.items()})) for field, c in _JSON_COLS.items()}
    cols[_TEXT_UPPER] = F.when(F.col(_ROUTE) == X.ROUTE_TEXT, F.upper(_STRIPPED))
    text_ts = TS.parse_text_prefix(F.col(_STRIPPED), as_of) if text_timestamps else F.lit(None).cast("timestamp")
    cols[_TEXT_TS] = F.when(F.col(_ROUTE) == X.ROUTE_TEXT, text_ts)
    staged = routed.withColumns(cols)
    found = F.col(_JSON_COLS["metadata"])
    maps = {name: metadata_map(prof.metadata_paths, [F.get(found, F.lit(i)) for i in range(len(prof.metadata_paths))])
            for name, prof in named.items()}
    return staged.withColumns({_JSON_TS: TS.parse_timestamp(F.col(_JSON_COLS["ts_text"])),
                               _JSON_COLS["metadata"]: F.when(is_json, pick(maps))})


def json_raw_fields(obj: Column, fields: J.Fields, profile: Profile, accept_numbers: bool = False) -> dict[str, Column]:
    """Field lookups of a parsed JSON object and its fields under a profile, before timestamp parsing.

    ``metadata`` is the array of the values at the profile's metadata paths.

    Only JSON strings count as found. With ``accept_numbers`` the timestamp,
    subject and outcome also accept JSON numbers (as their JSON text), so
    ``{"uid": 7, "status": 403, "timestamp": 1700000000}`` is read as well.
    """
    return {
        "message": F.coalesce(J.first_string(fields, _with_first(profile.message_field, MESSAGE_KEYS)), F.to_json(obj)),
        "severity": J.first_string(fields, _with_first(profile.severity_field, SEVERITY_KEYS)),
        "source": J.string_at(fields, profile.source_field) if profile.source_field else _null_str(),
        "ts_text": J.string_at(fields, profile.timestamp_field or "timestamp", accept_numbers),
        "subject_id": J.first_string(fields, SUBJECT_KEYS, accept_numbers),
        "outcome": J.first_string(fields, OUTCOME_KEYS, accept_numbers),
        "metadata": F.array(*[J.json_text_at(fields, p) for _, p in profile.metadata_paths]).cast("array<string>"),
    }


def _staged_json_fields(as_of: Column, raw: Column, keep_raw: bool) -> dict[str, Column]:
    ts = F.col(_JSON_TS)
    return {
        "timestamp": F.coalesce(ts, as_of),
        "message": F.col(_JSON_COLS["message"]),
        "severity": F.col(_JSON_COLS["severity"]),
        "source": F.col(_JSON_COLS["source"]),
        "subject_id": F.col(_JSON_COLS["subject_id"]),
        "outcome": F.col(_JSON_COLS["outcome"]),
        "metadata": F.col(_JSON_COLS["metadata"]),
        "raw": raw if keep_raw else F.lit(S.RAW_JSON_PLACEHOLDER),
        "original_format": F.lit(S.FORMAT_JSON),
        "quality": F.when(ts.isNotNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.PARTIAL)),
        "redactions": empty_redactions(),
    }


def _staged_text_fields(raw: Column, as_of: Column) -> dict[str, Column]:
    ts = F.col(_TEXT_TS)
    stripped = F.col(_STRIPPED)
    return {
        "timestamp": F.coalesce(ts, as_of),
        "message": stripped,
        "severity": text_severity(F.col(_TEXT_UPPER)),
        "source": F.lit(TEXT_SOURCE),
        "subject_id": _null_str(),
        "outcome": _null_str(),
        "metadata": empty_metadata(),
        "raw": raw,
        "original_format": F.lit(S.FORMAT_TEXT),
        "quality": F.when(ts.isNotNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.PARTIAL)),
        "redactions": empty_redactions(),
    }


def _records_from_stage(staged: DataFrame, keep: list[str], value_col: str, as_of: Column,
                        extra: list[Column] | None = None, keep_raw: bool = False) -> DataFrame:
    route = F.col(_ROUTE)
    raw = F.col(value_col)
    bad = malformed_fields(route, raw, as_of)
    branches = [
        (X.ROUTE_JSON, _staged_json_fields(as_of, raw, keep_raw)),
        (X.ROUTE_TEXT, _staged_text_fields(raw, as_of)),
        ("malformed", bad),
        (X.ROUTE_BLANK, bad),
    ]
    return staged.select(*keep, *(extra or []), *_record_columns(route, branches))


def ingest_lines(lines: DataFrame, profile: Profile, as_of, value_col: str = "value",
                 text_timestamps: bool = True, keep_value: bool = False,
                 json_only_col: str | None = None, accept_numbers: bool = False,
                 keep_raw: bool = False) -> DataFrame:
    """One record per input line: JSON, text or dead-letter, chosen per row.

    Every other input column (ids, host, file path, arrival time) passes
    through, so the result keys back to its source. The line count is kept
    exactly: no deduplication, no filtering.

    Options: ``text_timestamps=False`` gives text lines the ``as_of`` time
    instead of reading a leading stamp; ``accept_numbers`` lets JSON numbers
    count for timestamp, subject and outcome; ``keep_raw`` stores a JSON
    line itself as ``raw`` instead of the placeholder (mask it with a policy
    that covers quoted keys before it reaches a ledger).
    """
    as_of_col = TS.as_of_literal(as_of)
    routed = route_lines(lines, value_col, json_only_col)
    staged = _staged(routed, profile, None, as_of_col, text_timestamps, accept_numbers)
    keep = _passthrough(lines, value_col) + ([value_col] if keep_value else [])
    keep = [c for c in keep if c != json_only_col]
    return _records_from_stage(staged, keep, value_col, as_of_col, keep_raw=keep_raw)


def ingest_lines_by_profile(lines: DataFrame, profiles: dict[str, Profile], profile_col: str, as_of,
                            default: str = "gcp", value_col: str = "value") -> DataFrame:
    """As :func:`ingest_lines`, with the JSON profile chosen per row by name.

    ``profile_col`` names the profile to use for each line; unknown or null
    names use ``default``. Profiles are few, so each one is compiled into its
    own branch of one projection. Adds ``profile``: the profile used for JSON
    lines, readable or not, and null for text and blank lines.
    """
    as_of_col = TS.as_of_literal(as_of)
    known = sorted(profiles)
    chosen = F.when(F.col(profile_col).isin(known), F.col(profile_col)).otherwise(F.lit(default))
    routed = route_lines(lines.withColumn("_la_profile", chosen), value_col)
    staged = _staged(routed, profiles, "_la_profile", as_of_col, True)
    keep = [c for c in _passthrough(lines, value_col) if c != profile_col]
    used = F.when(F.startswith(F.col(_STRIPPED), F.lit("{")), F.col("_la_profile")).alias("profile")
    return _records_from_stage(staged, keep, value_col, as_of_col, [used])


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, evaluated once after the projections below.

    A plain ``filter`` on a computed column is pushed below the projection
    that computes it, which repeats the (expensive) computation inside the
    predicate. Exploding a zero-or-one element array keeps the work in one
    place.
    """
    cols = df.columns
    return df.withColumn("_la_keep", F.explode(F.array_compact(F.array(F.when(cond, F.lit(1)))))).select(*cols)


def fence(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Select ``cols`` and stop the optimizer from pushing later predicates below this point.

    A filter or join on a column computed by the parse-and-mask chain would
    otherwise be pushed below the projections that compute it, repeating
    the whole chain inside the predicate (and generating very large code).
    Re-emitting the row through a one-element ``inline`` keeps every later
    predicate on the computed values. Selecting the needed columns first
    lets the optimizer prune the rest of the chain.
    """
    picked = df.select(*cols) if cols else df
    return picked.select(F.inline(F.array(F.struct(*[F.col(c) for c in picked.columns]))))


def normalize_json(lines: DataFrame, profile: Profile, as_of, value_col: str = "value") -> DataFrame:
    """Records of the JSON lines that parse as one object; other lines are left out."""
    recs = ingest_lines(lines, profile, as_of, value_col)
    return keep_where(recs, (F.col("original_format") == S.FORMAT_JSON) & (F.col("quality") != S.MALFORMED))


def normalize_text(lines: DataFrame, as_of, value_col: str = "value", text_timestamps: bool = True) -> DataFrame:
    """Records of the non-blank lines that are not JSON."""
    recs = ingest_lines(lines, Profile("none"), as_of, value_col, text_timestamps)
    return keep_where(recs, (F.col("original_format") == S.FORMAT_TEXT) & (F.col("quality") != S.MALFORMED))


def quarantine_malformed(lines: DataFrame, as_of, value_col: str = "value") -> DataFrame:
    """Dead-letter records: blank lines and JSON lines that are not exactly one object."""
    as_of_col = TS.as_of_literal(as_of)
    routed = route_lines(lines, value_col)
    routed = keep_where(routed, F.col(_ROUTE).isin(X.ROUTE_BLANK, "malformed"))
    fields = malformed_fields(F.col(_ROUTE), F.col(value_col), as_of_col)
    return routed.select(*_passthrough(lines, value_col),
                         *[fields[n].cast(S.RECORD_SCHEMA[n].dataType).alias(n) for n in S.RECORD_FIELDS])


def parsed_objects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The JSON lines that parse as one object, with the object in column ``obj``."""
    routed = keep_where(route_lines(lines, value_col), F.col(_ROUTE) == X.ROUTE_JSON)
    return routed.select(*_passthrough(lines, value_col), F.col(_OBJ).alias("obj"))


def extract_metadata(lines: DataFrame, profile: Profile, value_col: str = "value") -> DataFrame:
    """``metadata`` of each JSON object line under the profile's key-to-path map."""
    objs = parsed_objects(lines, value_col)
    keep = [c for c in objs.columns if c != "obj"]
    return objs.select(*keep, metadata_from(F.col("obj"), profile.metadata_paths).alias("metadata"))


def extract_identity_outcome(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``subject_id`` and ``outcome`` of each JSON object line (top-level strings only)."""
    objs = parsed_objects(lines, value_col)
    keep = [c for c in objs.columns if c != "obj"]
    subject, outcome = identity_from(F.col("obj"))
    return objs.select(*keep, subject.alias("subject_id"), outcome.alias("outcome"))


def normalize_timestamps(lines: DataFrame, as_of, field: str = "timestamp", value_col: str = "value") -> DataFrame:
    """The timestamp text of each JSON object line, its UTC instant and parse quality."""
    as_of_col = TS.as_of_literal(as_of)
    objs = parsed_objects(lines, value_col)
    keep = [c for c in objs.columns if c != "obj"]
    ts_text = J.string_at(F.col("obj"), field)
    ts = TS.parse_timestamp(ts_text)
    return objs.select(
        *keep, ts_text.alias("ts_text"), F.coalesce(ts, as_of_col).alias("timestamp"),
        F.when(ts.isNotNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.PARTIAL)).alias("quality"),
    )


def strict_gate(records: DataFrame) -> DataFrame:
    """Pass records through, failing the job if any is a dead-letter record.

    The check counts malformed records first, so a failure names how many
    there are and nothing downstream runs or writes. The count is one
    narrow aggregate over the records.
    """
    bad = records.filter(F.col("quality") == S.MALFORMED).count()
    if bad:
        raise ValueError(f"strict ingest failed: {bad} malformed line(s)")
    return records
