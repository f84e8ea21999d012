"""Business rules of the sport-benefits scheme, kept in one frozen value.

Every operator takes a ``SchemeRules`` so that a different rate, threshold
or label set can be tested or deployed without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Commute-mode labels exactly as they appear in the HR workbooks. Only these two
# spellings earn the bonus; case, spaces and Unicode form must match.
WALKING_LABEL = "Marche/running"
CYCLING_LABEL = "Vélo/Trottinette/Autres"

# Short names used in the commute-audit messages for the two rewarded modes.
WALKING_SHORT = "Marche"
CYCLING_SHORT = "Vélo"

# Topic that carries the activity table's change records.
ACTIVITY_TOPIC = "wellbeing_cdc.public.activites_sportives"

# Label printed when a change names an employee id that HR does not know.
UNKNOWN_EMPLOYEE = "Salarié Inconnu ({})"


@dataclass(frozen=True)
class SchemeRules:
    """Rates, thresholds and labels of the scheme."""

    walking_label: str = WALKING_LABEL
    cycling_label: str = CYCLING_LABEL
    # Share of the yearly gross salary paid to walking and cycling commuters.
    bonus_rate: Decimal = Decimal("0.05")
    # Activities needed (inclusive) to earn the wellness days.
    activity_threshold: int = 15
    wellness_days: int = 5
    # Strict upper limits of the home-to-office route, in kilometres.
    walking_limit_km: int = 15
    cycling_limit_km: int = 25
    activity_topic: str = ACTIVITY_TOPIC
    # Longest sport text the activity table accepts.
    max_sport_length: int = 50

    @property
    def rewarded_modes(self) -> tuple[str, str]:
        return (self.walking_label, self.cycling_label)


DEFAULT_RULES = SchemeRules()
