"""What no physical plan may hold."""

import re

from pyspark.sql import DataFrame


def assert_scalable(table: DataFrame, python: bool = False) -> None:
    """The table's plan has no cross join, no window over all rows and, unless allowed, no Python."""
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert python or not re.search("EvalPython|InPandas|InArrow", plan)
