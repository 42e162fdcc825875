"""Alert thresholds and switches read from a JSON file."""

import json

import pytest
from riskweave.config import load_alert_config

SIGNALS = (
    "customer_id string, customer_name string, contract_value double, churn_probability double, "
    "recent_incidents bigint, recent_satisfaction double, usage_trend double"
)


def test_unknown_settings_are_refused(tmp_path):
    path = tmp_path / "alerts.json"
    path.write_text(json.dumps({"churn_probabilty": 0.9}))
    with pytest.raises(ValueError, match="churn_probabilty"):
        load_alert_config(str(path))
