"""Models fitted with Spark aggregations. Single-node solvers only ever receive aggregates of bounded size."""
