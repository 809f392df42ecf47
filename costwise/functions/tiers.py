"""Tier names and codes."""

from __future__ import annotations

# Names accepted in KPI filters, lower case, and the tier code each selects.
USER_TIER_CODES = {"free": 1, "pro": 2, "enterprise": 3}
MODEL_TIER_CODES = {"basic": 1, "standard": 2, "premium": 3}

# Columns a usage batch must carry, in the order validation checks them.
REQUIRED_COLUMNS = [
    "convo_id",
    "msg_count_5min",
    "tokens_5min",
    "avg_tokens_per_msg",
    "model_tier",
    "user_tier",
    "total_cost_usd",
]

# Pre-normalised copies carried through loads unchanged.
NORM_COLUMNS = [
    "msg_count_5min_norm",
    "tokens_5min_norm",
    "avg_tokens_per_msg_norm",
    "model_tier_norm",
    "user_tier_norm",
]

INTEGER_MEASURES = ["msg_count_5min", "tokens_5min", "model_tier", "user_tier"]
