"""Rules, redaction policies and JSON field profiles.

These are small option tables. They are read once on the driver and
compiled into literal expressions (an ordered ``CASE`` for rules, a chain of
regex projections for policies, fixed paths for profiles), so the large
tables never join against them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from .functions import patterns as P


@dataclass(frozen=True)
class Rule:
    rule_no: int
    control_id: str
    category: str
    description: str
    target_field: str
    pattern: str | None
    enabled: bool = True

    @property
    def is_redaction_rule(self) -> bool:
        return self.target_field == "redactions"


@dataclass(frozen=True)
class RedactionPolicy:
    name: str
    mask_ips: bool
    patterns: tuple[str, ...] = ()

    def steps(self) -> list[P.MaskStep]:
        """IP masking (if on), the built-in token rule, then custom patterns in order."""
        out = [P.ip_step()] if self.mask_ips else []
        out.append(P.token_step())
        out.extend(P.custom_step(p) for p in self.patterns)
        return out


@dataclass(frozen=True)
class Profile:
    name: str
    timestamp_field: str | None = "timestamp"
    message_field: str | None = None
    severity_field: str | None = None
    source_field: str | None = None
    metadata_paths: tuple[tuple[str, str], ...] = field(default_factory=tuple)


def load_rules(df: DataFrame, include_disabled: bool = False) -> list[Rule]:
    """Rules ordered by ``rule_no``; disabled rules only when asked for."""
    rules = [
        Rule(int(r["rule_no"]), r["control_id"], r["category"], r["description"], r["target_field"],
             r["pattern"], bool(r["enabled"]) if r["enabled"] is not None else False)
        for r in df.collect()
    ]
    if len({r.rule_no for r in rules}) != len(rules):
        raise ValueError("rule_no must be unique")
    for r in rules:
        if r.pattern is not None:
            P.capture_groups(r.pattern)
    return sorted((r for r in rules if include_disabled or r.enabled), key=lambda r: r.rule_no)


def load_policy(df: DataFrame, name: str) -> RedactionPolicy:
    rows = [r for r in df.collect() if r["policy"] == name]
    if not rows:
        raise KeyError(f"no redaction policy named {name!r}")
    r = rows[0]
    policy = RedactionPolicy(r["policy"], bool(r["mask_ips"]), tuple(r["patterns"] or ()))
    policy.steps()
    return policy


def load_profiles(df: DataFrame) -> dict[str, Profile]:
    out = {}
    for r in df.collect():
        paths = tuple((m["key"], m["path"]) for m in (r["metadata_paths"] or []))
        out[r["profile"]] = Profile(r["profile"], r["timestamp_field"], r["message_field"], r["severity_field"],
                                    r["source_field"], paths)
    return out


def load_profile(df: DataFrame, name: str) -> Profile:
    profiles = load_profiles(df)
    if name not in profiles:
        raise KeyError(f"no log profile named {name!r}")
    return profiles[name]
