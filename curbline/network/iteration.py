"""Shared driver loop for iterative graph algorithms."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbline.workspace import checkpoint

EDGES_PER_TASK = 200_000


class ConvergenceError(RuntimeError):
    """Raised when a loop reaches its step limit without converging."""


@dataclass(frozen=True)
class GraphLoop:
    """Runs an iterative graph algorithm, with the partition count derived from ``edge_count``.

    The state is checkpointed and checked for convergence every ``steps_per_plan`` steps. This keeps
    query plans small and limits recomputation after an executor failure to one batch of steps.
    """

    edge_count: int
    steps_per_plan: int
    max_steps: int

    def partition(self, table: DataFrame, key: str) -> DataFrame:
        """Repartition a table by ``key`` so that later joins on that key do not reshuffle it."""
        return table.repartition(
            max(1, math.ceil(self.edge_count / EDGES_PER_TASK)), key
        )

    def run(
        self,
        state: DataFrame,
        key: str,
        step: Callable[[DataFrame, int], DataFrame],
        has_settled: Callable[[DataFrame], bool] | None = None,
    ) -> DataFrame:
        """Apply ``step(state, step_index)`` up to ``max_steps`` times, stopping on convergence.

        Raise ``ConvergenceError`` if the convergence check ``has_settled`` is given but never met.
        """
        for start in range(0, self.max_steps, self.steps_per_plan):
            state = self.partition(state, key)
            for step_index in range(
                start, min(start + self.steps_per_plan, self.max_steps)
            ):
                state = step(state, step_index)
            state = checkpoint(state)
            if has_settled and has_settled(state):
                return state
        if has_settled:
            raise ConvergenceError(
                f"The state has not settled after {self.max_steps} steps"
            )
        return state
