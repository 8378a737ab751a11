"""Model-predictive control of many instances at once: settings, decisions, replays, logs and governance."""
