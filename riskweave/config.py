"""Reporting date and tunable thresholds shared by the jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields, replace
from datetime import datetime
from pathlib import Path

# Reporting instant of every job unless a caller passes another one.
AS_OF = datetime(2026, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class AlertConfig:
    """Thresholds and on/off switches of the churn alert rules."""

    churn_probability: float = 0.7
    high_value_contract: float = 50000.0
    high_value_probability: float = 0.3
    recent_incidents: int = 5
    low_satisfaction: float = 3.0
    usage_decline: float = -0.3
    enabled: dict = field(
        default_factory=lambda: {
            "HIGH_CHURN_RISK": True,
            "HIGH_VALUE_AT_RISK": True,
            "CRITICAL_INCIDENTS": True,
            "LOW_SATISFACTION": True,
            "USAGE_DECLINE": True,
        }
    )

    def is_on(self, alert_type: str) -> bool:
        return bool(self.enabled.get(alert_type, True))


def load_alert_config(path: str) -> AlertConfig:
    """Alert settings from a JSON file; settings that it lacks keep their defaults.

    The file holds an object with the names of :class:`AlertConfig`, for example
    ``{"churn_probability": 0.8, "enabled": {"USAGE_DECLINE": false}}``.
    """
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    defaults = AlertConfig()
    switches = settings.get("enabled", {})
    unknown = set(settings) - {f.name for f in fields(AlertConfig)} | set(switches) - set(defaults.enabled)
    if unknown:
        raise ValueError(f"unknown alert settings in {path}: {', '.join(sorted(unknown))}")
    return replace(defaults, **{**settings, "enabled": {**defaults.enabled, **switches}})


@dataclass(frozen=True)
class ChurnModelConfig:
    """Random-forest settings of the churn model."""

    num_trees: int = 100
    max_depth: int = 12
    seed: int = 42
    min_instances_per_node: int = 1
    # Larger node groups per pass and cached node ids cut the passes over the
    # data for deep trees; node ids are checkpointed every 10 iterations when a
    # checkpoint folder is set, which bounds lineage if an executor is lost.
    max_memory_in_mb: int = 1024
    cache_node_ids: bool = True
    checkpoint_interval: int = 10
