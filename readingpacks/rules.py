"""Consultation themes and the sampling rules for drawing packs."""

from dataclasses import dataclass

# The four questionnaires, keyed by the first character of a contribution's public reference number.
THEME_LABELS = {
    "1": "Démocratie et citoyenneté",
    "2": "Transition écologique",
    "3": "Fiscalité et dépenses publiques",
    "4": "Organisation de l'État et des services publics",
}
THEMES = tuple(THEME_LABELS)

# The share of a representative's pack that should come from their own district.
LOCAL_SHARE_GOAL = 0.75


@dataclass(frozen=True)
class DrawRules:
    """Configuration for sampling contributions into a pack.

    Attributes:
        quota: number of contributions per theme in a complete pack.
        seed: seed for every random choice; the same seed and data produce the same packs.
        max_chars: exclusive limit on a contribution's JSON length; contributions at or above it are never drawn.
    """

    quota: int = 25
    seed: int = 42
    max_chars: int = 50_000

    @property
    def pack_size(self) -> int:
        """The number of contributions in a complete pack."""
        return self.quota * len(THEMES)

    def __post_init__(self) -> None:
        if self.quota < 1:
            raise ValueError(f"quota must be at least 1, got {self.quota}")


DEFAULT_RULES = DrawRules()
