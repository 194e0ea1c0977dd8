"""Rule configuration: the code lists, status names and keyword patterns.

The values below are the ones the reporting rules are defined with. They are
kept together in one frozen object so a jurisdiction can swap a list (for
instance its own city spellings) without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Registry disease codes that count as COVID-19 incidents.
COVID_DISEASE_CODES = ("E-NCOV2019NP", "NCOV2019")

# Disease names used by the lab and status rules.
NON_POSITIVE_DISEASE = "Coronavirus Disease 2019 - Non-positive ELR"
SEROLOGY_DISEASE = "Coronavirus Disease 2019 - Serology Result"

# Case-sensitive substrings of the raw test name that mark an antibody test.
SEROLOGY_TEST_MARKERS = ("IGG", "IgG", "IgM")

# Lab status keyword rules, applied in this order to the upper-cased, trimmed
# organism text (org) and result text (res).
ORG_POSITIVE_SUBSTRINGS = ("POS",)
ORG_POSITIVE_EXACT = ("DETECTED",)
ORG_NEGATIVE_SUBSTRINGS = ("NEG", "NOT DET", "UNDETECTED", "NONE DET")
RES_POSITIVE_EXACT = ("POS-SEE REPORT", "POSITIVE", "DETECTED")
RES_NEGATIVE_EXACT = ("NOT DETECTED", "NEG-SEE REPORT", "NEGATIVE")
RES_NEGATIVE_SUBSTRINGS = ("NOT DETECTED",)
ORG_INVALID_SUBSTRINGS = ("INCONCLUSIVE", "INVALID", "INDETERMINATE", "PENDING")

# Status values.
POSITIVE = "Positive"
NEGATIVE = "Negative"
UNKNOWN = "Unknown"
INVALID = "Invalid"
INVALID_OR_PENDING = "Invalid or Pending"

# Registry status spellings with a rule of their own.
CONFIRMED = "Confirmed"
NOT_A_CASE = "Not A Case"
NOT_A_CASE_LOWER = "Not a Case"
OUT_OF_STATE = "Out of State"

# Vendor results recoded to a status; anything else is Invalid.
VENDOR_POSITIVE = "POSITIVE"
VENDOR_NEGATIVE = "NEGATIVE"

# Default birth date given to combined rows that have none.
DEFAULT_DOB = "1900-01-01"

# Test name that every kept lab report carries after the serology filter.
MOLECULAR_TEST = "PCR"


@dataclass(frozen=True)
class RuleConfig:
    """All rule values in one place; the defaults are the project's rules."""

    disease_codes: tuple = COVID_DISEASE_CODES
    non_positive_disease: str = NON_POSITIVE_DISEASE
    serology_disease: str = SEROLOGY_DISEASE
    serology_test_markers: tuple = SEROLOGY_TEST_MARKERS
    org_positive_substrings: tuple = ORG_POSITIVE_SUBSTRINGS
    org_positive_exact: tuple = ORG_POSITIVE_EXACT
    org_negative_substrings: tuple = ORG_NEGATIVE_SUBSTRINGS
    res_positive_exact: tuple = RES_POSITIVE_EXACT
    res_negative_exact: tuple = RES_NEGATIVE_EXACT
    res_negative_substrings: tuple = RES_NEGATIVE_SUBSTRINGS
    org_invalid_substrings: tuple = ORG_INVALID_SUBSTRINGS
    confirmed: str = CONFIRMED
    not_a_case: str = NOT_A_CASE
    not_a_case_lower: str = NOT_A_CASE_LOWER
    out_of_state: str = OUT_OF_STATE
    default_dob: str = DEFAULT_DOB
    person_key: tuple = field(default=("first_name", "last_name", "dob"))


DEFAULT = RuleConfig()
