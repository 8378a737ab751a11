"""SQL expressions for a single control decision. They read the controller's settings from columns of the same row.

A controller drives a controlled variable (CV) to its set point (SP) by adjusting an actuator setting (MV).
"""

from __future__ import annotations

from weirflow.functions.expressions import compiled_array, double
from weirflow.functions.numeric import clip, is_finite

# Number of candidate settings the optimiser evaluates, evenly spaced over the actuator's physical range.
N_CANDIDATES = 20
# Cost weight of actuator movement, relative to tracking error.
MOVE_PENALTY = 0.1
# Gain applied to the set point error by the proportional fallback when there is no model.
PROPORTIONAL_GAIN = 2.0
# Saturation thresholds, as multiples of the upper and lower physical limits.
SATURATED_ABOVE = 0.95
SATURATED_BELOW = 1.05
# Added to the width of the safety range to avoid division by zero in the fit score.
SAFETY_WIDTH_OFFSET = 0.001

IS_ACCEPTED = "control_status IN ('NORMAL', 'SATURATED')"


def in_deadband(cv: str) -> str:
    return f"({cv} >= deadband_lower AND {cv} <= deadband_upper)"


def is_safe(cv: str) -> str:
    return f"({cv} >= safety_lower AND {cv} <= safety_upper)"


def candidate_settings() -> str:
    """Build the array of candidate settings. The last element is exactly the upper limit."""
    n_intervals = N_CANDIDATES - 1
    grid_exprs = (
        f"mv_physical_lower + {i} * ((mv_physical_upper - mv_physical_lower) / {n_intervals})"
        for i in range(n_intervals)
    )
    return compiled_array([*grid_exprs, "mv_physical_upper"])


def tracking_error(cv: str) -> str:
    return f"(({cv} - target_sp) * ({cv} - target_sp))"


def control_cost(tracking_cost: str, mv: str) -> str:
    """Compute a setting's cost as its predicted tracking error plus the move penalty."""
    return f"({tracking_cost} + {double(MOVE_PENALTY)} * (({mv} - last_mv) * ({mv} - last_mv)))"


def _apply_rate_limited_change(change: str) -> str:
    return f"(last_mv + {clip(f'({change})', '-mv_max_change', 'mv_max_change')})"


def proportional_setting(cv: str) -> str:
    return _apply_rate_limited_change(
        f"{double(PROPORTIONAL_GAIN)} * (target_sp - {cv})"
    )


def constrained_setting(proposal: str) -> str:
    """Clip a proposed setting to the physical range, then apply the rate limit."""
    return _apply_rate_limited_change(
        f"{clip(proposal, 'mv_physical_lower', 'mv_physical_upper')} - last_mv"
    )


def is_saturated(mv: str) -> str:
    upper_factor = double(SATURATED_ABOVE)
    lower_factor = double(SATURATED_BELOW)
    return f"({mv} >= {upper_factor} * mv_physical_upper OR {mv} <= {lower_factor} * mv_physical_lower)"


def health_score(cv: str) -> str:
    """Score the CV from 1 at the set point down to 0 at a distance equal to the width of the safety range."""
    raw_score = f"1D - abs({cv} - target_sp) / (safety_upper - safety_lower)"
    return f"IF(safety_upper = safety_lower, 1D, greatest(0D, {raw_score}))"


def health_level(score: str) -> str:
    return f"""CASE WHEN {is_finite(score)} IS NOT TRUE THEN 'NONE'
                    WHEN {score} >= good_threshold THEN 'GOOD'
                    WHEN {score} >= normal_threshold THEN 'NORMAL'
                    ELSE 'POOR' END"""


def fit_score(error: str) -> str:
    """Compute the per-decision score stored as ``r2`` in the performance log."""
    return f"greatest(0D, 1D - try_divide({error}, safety_upper - safety_lower + {double(SAFETY_WIDTH_OFFSET)}))"
