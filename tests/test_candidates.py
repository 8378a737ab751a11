"""Tests for the optimizer's candidate settings and their predictions."""

from weirflow.control.optimizer import linear_predictions, with_predictions


def test_predicts_candidates_without_per_candidate_lambda(spark, capsys):
    term_expr = "struct(double(n) AS center, double(id % 3) AS spread, IF(id = 7, NULL, 0.3D + n) AS weight)"
    binding_expr = "struct('CV' AS kind, name AS feature_name, '' AS tag_name)"
    input_df = spark.range(60).selectExpr(
        "map('a', sin(id), 'b', cos(id)) AS tag_values",
        f"transform(slice(array('a', 'b', 'a'), 1, 2 + int(id % 7 = 0)), name -> {binding_expr}) AS feature_bindings",
        f"""IF(id % 5 = 0, NULL, struct(1.5D AS intercept,
               transform(slice(array(1, 2, 3), 1, int(id % 4)), n -> {term_expr}) AS terms)) AS model""",
        *(
            f"id / 7 AS {name}"
            for name in (
                "target_sp",
                "deadband_lower",
                "deadband_upper",
                "mv_physical_lower",
            )
        ),
        "90D AS mv_physical_upper",
    )
    predictions_df = with_predictions(input_df)
    predictions_df.explain()
    plan = capsys.readouterr().out
    assert "transform(candidates" not in plan and "lambda step" not in plan

    result_rows = predictions_df.selectExpr(
        "*", f"{linear_predictions('model')} AS expected"
    ).collect()
    assert sum(row.predictions is not None for row in result_rows) == 12
    for row in result_rows:
        lower = row.mv_physical_lower
        assert row.candidates == [
            *(lower + step * ((90 - lower) / 19) for step in range(19)),
            90,
        ]
        assert row.predictions == row.expected
