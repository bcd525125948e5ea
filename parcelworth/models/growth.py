"""Pipelined tree-growth schedule for one model, with state that can be checkpointed and restored.

Step t starts a tree and requests the next splits for trees started a multiple of `pace` steps
earlier. Its results are applied just before step t + pace, even if they arrive sooner. This makes
the trees deterministic, regardless of timing or whether the run was interrupted and resumed.
"""

import io
from collections import deque
from dataclasses import dataclass, field

import numpy as np

from parcelworth.models import trees
from parcelworth.models.passes import PassResult
from parcelworth.models.settings import BoostingSettings


@dataclass
class Growth:
    """Scheduler state for a model's trees that have not been evaluated yet.

    `growing` holds in-progress trees, keyed by start step. `grown` holds full-depth trees, keyed by
    the first step that uses them, which is also the step that evaluates the model with them.
    """

    settings: BoostingSettings
    steps: int = 0
    started: int = 0
    growing: dict[int, np.ndarray] = field(default_factory=dict)
    grown: dict[int, np.ndarray] = field(default_factory=dict)
    arrived: deque[PassResult] = field(default_factory=deque)

    @property
    def pace(self) -> int:
        """The number of steps in flight at a time."""
        return max(1, self.settings.pipelines)

    def next_step(self) -> list[tuple[np.ndarray, bool]]:
        """Advance one step and return `(tree, needs_splits)` per in-progress tree, oldest first."""
        step, settings = self.steps, self.settings
        if self.started < settings.max_rounds and (
            settings.pipelines or not self.growing
        ):
            self.growing[step] = trees.new_tree()
            self.started += 1
        self.steps += 1
        return [
            (tree, (step - start) % self.pace == 0)
            for start, tree in self.growing.items()
        ]

    def apply_due_findings(self) -> tuple[np.ndarray, PassResult] | None:
        """Apply the splits from the oldest in-flight step.

        Return the tree that step evaluated and its pass result, or None if it evaluated no tree.
        """
        step = self.steps - self.pace
        if step < 0:
            return None
        result = self.arrived.popleft()
        splits = result.splits
        for start in [
            start for start in self.growing if (step - start) % self.pace == 0
        ]:
            tree_splits, splits = np.split(
                splits, [len(trees.leaf_nodes(self.growing[start]))]
            )
            self.growing[start] = trees.grow_tree(
                self.growing[start], tree_splits, self.settings
            )
            if self.steps - start == self.settings.max_depth * self.pace:
                self.grown[self.steps] = self.growing.pop(start)
        return (self.grown.pop(step), result) if step in self.grown else None

    def to_bytes(self) -> bytes:
        """Serialize the state. The results of all in-flight steps must have been received."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            counts=[self.steps, self.started],
            errors=[(result.train_error, result.eval_error) for result in self.arrived],
            **{f"splits {i}": result.splits for i, result in enumerate(self.arrived)},
            **{f"growing {step}": tree for step, tree in self.growing.items()},
            **{f"grown {step}": tree for step, tree in self.grown.items()},
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, settings: BoostingSettings, data: bytes) -> "Growth":
        arrays = dict(np.load(io.BytesIO(data)))
        counts = arrays.pop("counts").tolist()
        errors = arrays.pop("errors").tolist()
        by_kind = {"splits": {}, "growing": {}, "grown": {}}
        for name, array in arrays.items():
            kind, index = name.split()
            by_kind[kind][int(index)] = array
        results = deque(
            PassResult(by_kind["splits"][i], *error_sums)
            for i, error_sums in enumerate(errors)
        )
        return cls(settings, *counts, by_kind["growing"], by_kind["grown"], results)
