"""Harmonization specifications: plain data that drives one plan.

A specification names the labels that select variables, the text rules that name
targets and the ordered recode rules. The two shipped specifications harmonize
left-right self-placement (one target, weights, one row per respondent) and trust
in institutions (many targets on three scales, one row per respondent and target).
"""

from __future__ import annotations

from dataclasses import dataclass

from crosswave.functions.text import TRUST_PHRASES, TRUST_SYNONYMS


@dataclass(frozen=True)
class LeftRightSpec:
    """Select one concept by its exact label plus country, weight and id roles."""

    target_label: str = "LEFT-RIGHT PLACEMENT"
    target: str = "lrscale"
    # Waves to leave out; None means the waves with no country (ISO) variable.
    skip_waves: tuple[str, ...] | None = None
    country_marker: str = "ISO "
    # Exact labels of design weight variables.
    weight_labels: tuple[str, ...] = (
        "WEIGHT RESULT FROM TARGET", "EUROPEAN WEIGHT", "NATION WEIGHT", "WEIGHT EUROPE",
    )
    # Label phrases and name prefixes of respondent ID variables, ignoring case.
    id_phrases: tuple[str, ...] = (
        "id serial number", "respondent id", "unique case id", "unique id", "serial case id",
    )
    id_prefixes: tuple[str, ...] = ("v", "uniqid", "unique_id")
    id_exempt_names: tuple[str, ...] = ("caseid",)
    valid_max: float = 10.0
    level_limit: int = 1000


@dataclass(frozen=True)
class TrustSpec:
    """Select many items by label pattern, name them by text rules, recode three scales."""

    pattern: str = "TRUST|RELY"
    # First archive_id to search; None means the earliest wave fielded in floor_year or later.
    floor: str | None = None
    floor_year: int = 1995
    exclusions: tuple[str, ...] = ("TRUST IN PEOPLE|INDEX|TRUST THAT|(REC)", "RELY ON OTHER|TRUSTWORTHY")
    phrases: tuple[str, ...] = tuple(TRUST_PHRASES)
    synonyms: tuple[tuple[str, str], ...] = tuple(TRUST_SYNONYMS)
    country_marker: str = "ISO "
    missing_pattern: str = "know|DK|NA|Inap"
    # Waves on the ten-point scale; None means waves whose item labels end in (10PSCALE).
    shift_waves: tuple[str, ...] | None = None
    shift_label_suffix: str = "(10PSCALE)"
    # Waves on the reversed four-point scale; None means waves whose items label exactly codes 1-5.
    reverse_waves: tuple[str, ...] | None = None
    reverse_codes: tuple[str, ...] = ("1", "2", "3", "4", "5")
    unmatched: str = "keep"
    binary_missing_codes: tuple[str, ...] = ("3",)
    level_limit: int = 1000


LEFT_RIGHT = LeftRightSpec()
TRUST = TrustSpec()
