"""Rules for triggering model retraining and promoting shadow models to production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.control.configs import INSTANCE_KEYS, ROLES
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.numeric import is_finite
from weirflow.functions.times import bucket_number, bucket_time
from weirflow.operators.joins import lookup_join
from weirflow.operators.metrics import METRICS
from weirflow.operators.series import POSITION, number_rows
from weirflow.operators.window_functions import PreviousNonNull, Lag
from weirflow.operators.windows import add_windows
from weirflow.workspace import checkpoint

COMPARATORS = (">", ">=", "<", "<=")

# Tolerate floating-point error when comparing an improvement with its threshold.
_TOLERANCE = "1E-9D"


def unpivot_slots(slots: DataFrame) -> DataFrame:
    """Unpivot the populated slots to one row per instance and ``role``, with its ``model_path``."""
    stack_args = ", ".join(f"'{role.upper()}', {role}_path" for role in ROLES)
    return slots.selectExpr(
        *INSTANCE_KEYS, f"stack({len(ROLES)}, {stack_args}) AS (role, model_path)"
    ).dropna()


def update_model_paths(configs: DataFrame, slots: DataFrame) -> DataFrame:
    """Update the configs' model paths from ``unpivot_slots`` output. Paths with no matching slot are unchanged."""
    path_exprs = {
        f"_{role}": f"max(IF(role = '{role.upper()}', model_path, NULL))"
        for role in ROLES
    }
    joined_df = configs.join(
        summarize(slots, INSTANCE_KEYS, path_exprs), "instance_id", "left"
    )
    return derive(
        joined_df,
        {f"{role}_model_path": f"nvl(_{role}, {role}_model_path)" for role in ROLES},
    ).drop(*path_exprs)


def promote(slots: DataFrame, is_requested: str) -> DataFrame:
    """Copy the shadow path to the formal slot where requested, and add the ``outcome``. The shadow slot is unchanged."""
    outcome = f"""CASE WHEN NOT ({is_requested}) THEN 'NOT_ASKED'
                       WHEN shadow_path IS NULL THEN 'NO_SHADOW'
                       ELSE 'PROMOTED' END"""
    return derive(
        derive(slots, outcome=outcome),
        formal_path="IF(outcome = 'PROMOTED', shadow_path, formal_path)",
    )


def switch_rules(configs: DataFrame) -> DataFrame:
    """Return the ``auto_switch`` fields for instances whose rule is enabled, complete and valid."""
    rules = (
        configs.where("auto_switch_to_formal")
        .select(*INSTANCE_KEYS, "auto_switch.*")
        .dropna()
    )
    return rules.where(
        f"observation_period > 0 AND {is_finite('rmse_improvement_threshold')}"
    )


def switch_decisions(performance_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare both models per instance and observation period, and flag when to ``promote`` the shadow model.

    A period has ``passed`` if both models have enough samples and the shadow's relative RMSE improvement meets the
    rule's threshold. ``streak`` counts consecutive passing periods; a period with no rows resets it.
    """
    valid_scores = performance_log.where(
        f"model_type IN ('FORMAL', 'SHADOW') AND {is_finite('rmse')}"
    )
    bucketed_scores = derive(
        lookup_join(valid_scores, rules, INSTANCE_KEYS),
        _period=bucket_number("ts", "observation_period"),
    )
    count_exprs = {
        f"n_{role}": f"count_if(model_type = '{role.upper()}')" for role in ROLES
    }
    rmse_exprs = {
        f"{role}_rmse": f"avg(IF(model_type = '{role.upper()}', rmse, NULL))"
        for role in ROLES
    }
    periods = derive(
        summarize(
            bucketed_scores, [*rules.columns, "_period"], count_exprs | rmse_exprs
        ),
        period_start=bucket_time("_period", "observation_period"),
        passed=f"""(least(n_formal, n_shadow) >= min_valid_samples AND formal_rmse > 0
                    AND try_divide(formal_rmse - shadow_rmse, formal_rmse)
                        >= rmse_improvement_threshold - {_TOLERANCE}) IS TRUE""",
    )
    ordered_periods = number_rows(checkpoint(periods), INSTANCE_KEYS, ["_period"])
    lagged_periods = add_windows(
        ordered_periods, {"_passed_before": Lag("IF(passed, _period, NULL)", 1)}
    )
    streak_starts = lagged_periods.derive(
        _start="IF(_passed_before <=> _period - 1, NULL, _period)"
    )
    streaks = add_windows(
        streak_starts, {"_earlier_start": PreviousNonNull("_start")}
    ).derive(streak="IF(passed, _period - nvl(_start, _earlier_start) + 1, 0)")
    decisions = derive(
        streaks.rows, promote="passed AND streak >= consecutive_satisfy_count"
    )
    return decisions.select(
        *INSTANCE_KEYS,
        "period_start",
        *count_exprs,
        *rmse_exprs,
        "passed",
        "streak",
        "promote",
    )


def retrain_rules(configs: DataFrame) -> DataFrame:
    """Return the ``auto_retrain`` fields for instances with a valid rule."""
    rules = derive(
        configs.select(*INSTANCE_KEYS, "auto_retrain.*"),
        metric_type="lower(metric_type)",
    )
    is_supported = f"metric_type IN {METRICS} AND comparator IN {COMPARATORS}"
    return rules.where(
        f"{is_supported} AND {is_finite('threshold')} AND consecutive_count >= 1"
    )


def with_consecutive_breaches(
    log_with_rules: DataFrame, order: Sequence[str], open_run: str = "0"
) -> DataFrame:
    """Add ``metric_value`` and ``run``, the running count of consecutive breaches, to log rows joined with their rule.

    ``open_run`` is a SQL expression for the breach count carried over from before an instance's first row.
    """
    metric_expr = (
        "CASE metric_type "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in METRICS)
        + " END"
    )
    comparison_cases = " ".join(
        f"WHEN '{comparator}' THEN metric_value {comparator} threshold"
        for comparator in COMPARATORS
    )
    flagged_df = derive(log_with_rules, metric_value=metric_expr).selectExpr(
        "id",
        *INSTANCE_KEYS,
        "ts",
        "metric_type",
        "metric_value",
        "consecutive_count",
        f"({is_finite('metric_value')} AND CASE comparator {comparison_cases} END) IS TRUE AS _breach",
        f"{open_run} AS _open_run",
    )
    last_non_breach = PreviousNonNull(f"IF(_breach, NULL, {POSITION})")
    ordered_log = add_windows(
        number_rows(flagged_df, INSTANCE_KEYS, order), {"_last_calm": last_non_breach}
    )
    runs = ordered_log.derive(
        run=f"IF(_breach, {POSITION} - nvl(_last_calm, -1 - _open_run), 0)"
    )
    return runs.drop("_breach", "_open_run", "_last_calm").to_frame()


def retrain_flags(performance_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the logged breaches of each rule, and report whether and when consecutive breaches ``triggered`` it."""
    breach_stats = summarize(
        with_consecutive_breaches(
            lookup_join(performance_log, rules, INSTANCE_KEYS), ["ts", "id"]
        ),
        INSTANCE_KEYS,
        n_rows="count(*)",
        n_breaches="count_if(run > 0)",
        longest_run="max(run)",
        first_trigger_ts="min(IF(run = consecutive_count, ts, NULL))",
    )
    count_exprs = (
        f"nvl({name}, 0) AS {name}" for name in ("n_rows", "n_breaches", "longest_run")
    )
    return rules.join(breach_stats, "instance_id", "left").selectExpr(
        *INSTANCE_KEYS,
        *count_exprs,
        "first_trigger_ts IS NOT NULL AS triggered",
        "first_trigger_ts",
    )
