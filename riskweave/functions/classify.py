"""Rule-based classifications of security-log fields (first match wins).

Each function maps columns to a label with a CASE expression.  The value lists
are parameters so that a deployment can widen them; the defaults are the rules
the security marts are defined with.  All comparisons are exact and
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.exprs import col, first_match

# Severity label -> numeric score; any other value scores 0 in the security log.
SEVERITY_SCORES = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1}

# Action taken by the sensor -> response category.
RESPONSE_CATEGORIES = {"Blocked": "Prevented", "Logged": "Detected", "Ignored": "Ignored"}

# Source-address prefixes treated as internal (all of 172.* is included on purpose).
INTERNAL_PREFIXES = ("10.", "192.168.", "172.")

# Country names whose presence in the location text marks the geography.
HIGH_RISK_GEOS = ("China", "Russia", "North Korea")
LOW_RISK_GEOS = ("US", "UK", "Canada")

# Destination ports by service class, tested in this order.
REMOTE_ACCESS_PORTS = (22, 23, 3389, 5900)
WEB_PORTS = (80, 443, 8080, 8443)
STANDARD_PORTS = (21, 22, 25, 53, 110, 143)

MALWARE_INDICATOR = "IoC Detected"
ALERT_TRIGGERED = "Alert Triggered"


def severity_score(c: str | Column, unknown: int | None = 0) -> Column:
    """Critical 4, High 3, Medium 2, Low 1, anything else ``unknown`` (0 by default)."""
    c = col(c)
    cases = [(c == label, score) for label, score in SEVERITY_SCORES.items()]
    other = F.lit(unknown) if unknown is not None else F.lit(None)
    return first_match(*cases, otherwise=other.cast("int")).cast("int")


def response_category(c: str | Column) -> Column:
    c = col(c)
    return first_match(*[(c == k, v) for k, v in RESPONSE_CATEGORIES.items()], otherwise="Unknown")


def flag_equals(c: str | Column, value: str) -> Column:
    """True when the text equals ``value``; NULL gives false."""
    return col(c).eqNullSafe(F.lit(value))


def has_malware_indicators(c: str | Column) -> Column:
    return flag_equals(c, MALWARE_INDICATOR)


def alert_triggered(c: str | Column) -> Column:
    return flag_equals(c, ALERT_TRIGGERED)


def ip_classification(c: str | Column, internal_prefixes=INTERNAL_PREFIXES) -> Column:
    c = col(c)
    internal = None
    for prefix in internal_prefixes:
        cond = c.startswith(prefix)
        internal = cond if internal is None else internal | cond
    return F.when(internal, "Internal").otherwise("External")


def geo_risk_level(c: str | Column, high=HIGH_RISK_GEOS, low=LOW_RISK_GEOS) -> Column:
    c = col(c)

    def any_of(names):
        cond = None
        for name in names:
            part = c.contains(name)
            cond = part if cond is None else cond | part
        return cond

    return first_match(
        (any_of(high), "High Risk Geography"),
        (any_of(low), "Low Risk Geography"),
        otherwise="Medium Risk Geography",
    )


def port_category(c: str | Column) -> Column:
    c = col(c)
    return first_match(
        (c.isin(*REMOTE_ACCESS_PORTS), "Remote Access"),
        (c.isin(*WEB_PORTS), "Web Services"),
        (c.isin(*STANDARD_PORTS), "Standard Services"),
        (c > 1024, "High Port"),
        otherwise="System Port",
    )


def attack_sophistication(signature: str | Column, indicators: str | Column) -> Column:
    sig = col(signature)
    return first_match(
        ((sig == "Known Pattern A") & has_malware_indicators(indicators), "Advanced"),
        (sig == "Known Pattern B", "Intermediate"),
        otherwise="Basic",
    )


def normalise_case(c: str | Column) -> Column:
    """Trim surrounding blanks; upper-case first letter, lower-case the rest."""
    c = F.trim(col(c))
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
