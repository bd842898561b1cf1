"""Diagnosis-code rules: normalisation, coding version and chronic-condition labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmill.functions.exprs import col

# Chronic-condition rules, in priority order: label, then prefixes of the
# unpunctuated upper-case code ("a-b" is a range of prefixes), as the claims
# analysis defines them.  The first rule that matches wins.
CONDITION_RULES = [
    ("MoodDisorder", "F3, 296"),
    ("Psychoses", "F2, 295"),
    ("Asthma", "J45, 493"),
    ("COPD", "416, 490-492, 494-496, 500-505, 5064, 5081, 5088, I278, I279, J40-J44, J46, J47, J60-J67, J684, J701, J703"),
    ("Diabetes", "250, E10, E11, E13"),
    ("HeartFailure", "428, I50"),
    ("Hypertension", "401-405, I10-I15"),
    ("Dementia", "290, 2941, 3312, F01-F03"),
    ("Epilepsy", "345, G40"),
    ("ESRD", "5856"),
    ("IHD", "410-414"),
    ("BrainInjury", "851-854, S06"),
    ("NicotineDependance", "F17, 3050, 3051, T652"),
    ("TIA", "3623, 430, 431, 435, 436, G450-G453, G458, G459, H341, I60, I61, I63, I64, 433X1, 434X1"),
    ("SubstanceAbuse", "2652, 2911-2913, 2915-2919, 3030, 3039, 3575, 4255, 5353, 5710, 5713, 980, V113, E52, G621, "
                       "I426, K292, K700, K703, K709, T51, Z502, Z714, Z720, Z721"),
]

# Fragments that mark a condition wherever they occur in the code, not only at its start.
CONDITION_ANYWHERE = {"ESRD": ["N186"], "IHD": ["I25"]}

CONDITION_LABELS = [label for label, _ in CONDITION_RULES]

# Place of service whose claims are left out of the clean claim table.
EXCLUDED_PLACE = "EMERGENCY ROOM - HOSPITAL"


def expand_prefixes(spec: str) -> list[str]:
    """Turn '490-492, J40-J44, 5064' into the list of plain prefixes."""
    out: list[str] = []
    for part in (p.strip() for p in spec.split(",")):
        if "-" not in part:
            out.append(part)
            continue
        lo, hi = part.split("-")
        stem = lo.rstrip("0123456789")
        a, b = int(lo[len(stem):]), int(hi[len(stem):])
        width = len(lo) - len(stem)
        out.extend(f"{stem}{i:0{width}d}" for i in range(a, b + 1))
    return out


def condition_pattern(label: str, prefixes: list[str]) -> str:
    alternatives = [f"^{p}" for p in prefixes] + CONDITION_ANYWHERE.get(label, [])
    return "|".join(f"(?:{a})" for a in alternatives)


def condition_of(code) -> Column:
    """Label of the first condition rule matching an unpunctuated upper-case code, else NULL."""
    code = col(code)
    expr = None
    for label, spec in CONDITION_RULES:
        test = code.rlike(condition_pattern(label, expand_prefixes(spec)))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def has_condition(code) -> Column:
    """Whether any condition rule matches an unpunctuated upper-case code, found by one search for all rules."""
    prefixes = [p for _, spec in CONDITION_RULES for p in expand_prefixes(spec)]
    anywhere = [fragment for fragments in CONDITION_ANYWHERE.values() for fragment in fragments]
    return col(code).rlike("|".join([f"^(?:{'|'.join(prefixes)})", *anywhere]))


def condition_sql(code_sql: str) -> str:
    """The same rule chain as a DuckDB CASE expression (for oracle queries)."""
    arms = []
    for label, spec in CONDITION_RULES:
        pattern = condition_pattern(label, expand_prefixes(spec))
        arms.append(f"WHEN regexp_matches({code_sql}, '{pattern}') THEN '{label}'")
    return "CASE " + " ".join(arms) + " END"


def clean_code(c) -> Column:
    """Slot text with outer white space removed and letters upper-cased; empty text is NULL."""
    t = F.upper(F.trim(col(c)))
    return F.when(t != F.lit(""), t)


def code_version(code) -> Column:
    """ICD version of a cleaned (still punctuated) code.

    9 when the code starts with a digit, or holds E and three digits, or V, two
    digits and a dot -- unless it is such a V code that also holds an X; 10
    otherwise, including a missing code.
    """
    code = col(code)
    v_code = code.rlike("V[0-9]{2}\\.")
    is9 = code.rlike("^[0-9]") | code.rlike("E[0-9]{3}") | (v_code & ~code.contains("X"))
    return F.when(F.coalesce(is9, F.lit(False)), F.lit(9)).otherwise(F.lit(10))


def strip_punctuation(code) -> Column:
    """Remove every ASCII punctuation character (POSIX ``[:punct:]``)."""
    return F.regexp_replace(col(code), "\\p{Punct}", "")
