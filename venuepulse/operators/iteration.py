"""Iterative DataFrame transformations with periodic materialization."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from venuepulse.runtime.scratch import materialize, release


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    store_every: int = 5,
) -> DataFrame:
    """Apply ``step`` repeatedly and materialize the result. ``step`` should use its input once, or plans double in size.

    The state is also checkpointed every ``store_every`` iterations, which bounds both the plan size and the
    recomputation after an executor is lost. Each checkpoint replaces the previous one.
    """
    checkpoints: list[DataFrame] = []
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == num_iterations:
            state = materialize(state)
            release(*checkpoints)
            checkpoints = [state]
    return state
