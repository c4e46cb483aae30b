"""Helpers for inspecting Spark's executed physical plans."""

from staymart.sources.scratch import materialize

# Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to 1 KB.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch, module) -> list[str]:
    """Patch `module.materialize` to append each DataFrame's final plan to the returned list."""
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans
