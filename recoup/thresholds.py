"""Risk tier score thresholds and parsing of the JSON configs that override them."""

import json
from dataclasses import dataclass, fields

NOT_AN_OBJECT = "no object"
UNKNOWN_KEY = "unknown key"
NOT_NUMERIC = "not numeric"
WRONG_ORDER = "wrong order"


class ConfigError(ValueError):
    """Raised for an invalid threshold config; ``reason`` is one of the four constants above."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"risk config rejected ({reason}): {detail}")
        self.reason = reason


@dataclass(frozen=True)
class RiskThresholds:
    """Risk tier thresholds: scores >= ``low_min_ext_score`` are Low risk, scores < ``high_max_ext_score`` are High."""

    low_min_ext_score: float = 0.65
    high_max_ext_score: float = 0.45

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, bool) or not isinstance(value, int | float):
                raise ConfigError(NOT_NUMERIC, f"{name} is {value!r}")
        if not self.high_max_ext_score < self.low_min_ext_score:
            raise ConfigError(
                WRONG_ORDER,
                f"High ends at {self.high_max_ext_score}, which is not below Low's start",
            )

    @classmethod
    def from_json(cls, text: str | None) -> "RiskThresholds":
        """Parse and validate a JSON config, using defaults for missing keys."""
        try:
            config = json.loads(
                text or "", parse_int=float, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError) as error:
            raise ConfigError(NOT_AN_OBJECT, f"not JSON ({error})") from error
        if not isinstance(config, dict):
            raise ConfigError(NOT_AN_OBJECT, f"found a {type(config).__name__}")
        if unknown_keys := config.keys() - {field.name for field in fields(cls)}:
            raise ConfigError(UNKNOWN_KEY, ", ".join(sorted(unknown_keys)))
        return cls(**config)


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


DEFAULT_THRESHOLDS = RiskThresholds()
