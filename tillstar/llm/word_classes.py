"""Word class hierarchy for a vocabulary of any size, computed without materializing its words.

The top levels form the trunk, which all tokens share. Each class directly below it is the root of a
branch. A branch only sees the tokens of its own words, so it can be modelled independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_TRUNK_LEVELS = 3


class UnitCounts:
    """Run-length encoded unit counts: ``repeats[i]`` consecutive units have count ``values[i]``."""

    def __init__(self, values: np.ndarray, repeats: np.ndarray) -> None:
        self.units = int(repeats.sum())
        self._values = values
        self._firsts = np.cumsum(repeats) - repeats
        self._sums = np.cumsum(values * repeats) - values * repeats

    def of(self, units: np.ndarray) -> np.ndarray:
        counts = self._leading.take(units, mode="clip")
        uncached_idx = np.flatnonzero(units >= len(self._leading))
        counts[uncached_idx] = self._values.take(self._runs(units.take(uncached_idx)))
        return counts

    def before(self, units: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the counts at each of ``units``."""
        runs = self._runs(units)
        return self._sums[runs] + (units - self._firsts[runs]) * self._values[runs]

    @cached_property
    def _leading(self) -> np.ndarray:
        """Decoded counts of the lowest unit ids, which avoid a binary search for most tokens."""
        return self._values.take(self._runs(np.arange(min(self.units, 1 << 17))))

    def _runs(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._firsts, units, "right") - 1


class ClassHierarchy:
    """A class tree over any number of units, with frequent units closest to the root.

    A level's members are its units followed by the classes of the next level. Class 0 is the root,
    whose members are the top-level classes. Units from ``first_rare`` onwards belong to branches.
    """

    def __init__(self, width: int, num_units: int) -> None:
        self.width = width
        self.classes = [1, width]
        self.units = [0]
        while num_units > (capacity := self.classes[-1] * width):
            num_child_classes = min(
                math.ceil((num_units - capacity) / (width - 1)), capacity * 3 // 4
            )
            self.classes.append(num_child_classes)
            self.units.append(capacity - num_child_classes)
            num_units -= capacity - num_child_classes
        self.units.append(num_units)
        self.first_rare = sum(self.units[:_TRUNK_LEVELS])
        self.branch_count = sum(self.classes[_TRUNK_LEVELS:][:1])

    def whole(self) -> HierarchySection:
        return HierarchySection(
            self, 0, [np.arange(count) for count in self.classes], sum(self.units)
        )

    def trunk(self, num_context_words: int = 0) -> HierarchySection:
        """Return the trunk, its table sized for the larger of its outputs and ``num_context_words``."""
        classes = [np.arange(count) for count in self.classes[:_TRUNK_LEVELS]]
        return HierarchySection(
            self,
            0,
            classes,
            max(self.first_rare + self.branch_count, num_context_words),
        )

    def branches(self, shard_id: int, num_shards: int) -> HierarchySection:
        """Return the branches whose index modulo ``num_shards`` equals ``shard_id``."""
        class_ids = np.arange(shard_id, self.branch_count, num_shards)
        classes = []
        num_outputs = 0
        for level in range(_TRUNK_LEVELS, len(self.units)):
            classes.append(class_ids[class_ids < self.classes[level]])
            children = (
                classes[-1][:, None] * self.width
                + np.arange(self.width)
                - self.units[level]
            )
            class_ids = children[children >= 0]
            num_outputs = num_outputs + int((children < 0).sum())
        return HierarchySection(self, _TRUNK_LEVELS, classes, num_outputs)

    def branch_of(self, units: np.ndarray) -> np.ndarray:
        """Return the branch index of each unit. Units must be at least ``first_rare``."""
        return (
            self.paths(units, _TRUNK_LEVELS)[0] // self.width if len(units) else units
        )

    def paths(self, units: np.ndarray, start_level: int) -> list[np.ndarray]:
        """Return the position of each unit or its ancestor at every level from ``start_level`` down.

        Positions index all members of a level, and are negative for units at a shallower level.
        """
        # NumPy only vectorizes division and comparison for narrow integer types.
        units = units.astype(
            np.int32 if sum(self.classes) * self.width < 2**31 else np.int64
        )
        positions, paths = units - sum(self.units), []
        for level in reversed(range(start_level, len(self.units))):
            positions = np.minimum(
                positions // self.width, units - sum(self.units[: level + 1])
            )
            positions += self.units[level]
            paths.append(positions)
        return paths[::-1]

    def choices(self, units: np.ndarray, levels: range) -> tuple[np.ndarray, ...]:
        """Return the token, class and member of each step on the units' paths within ``levels``."""
        paths = self.paths(units, levels.start)[: len(levels)]
        step_idx = np.flatnonzero(
            np.stack([positions >= 0 for positions in paths], axis=1)
        )
        member_ids = [
            self._picks(positions, level) for positions, level in zip(paths, levels)
        ]
        return step_idx // len(levels), *self._split(
            np.stack(member_ids, axis=1).take(step_idx)
        )

    def choices_by_level(self, units: np.ndarray, levels: range) -> Iterator[tuple]:
        """Like :meth:`choices`, but yield one level at a time. A slice selects all tokens."""
        for level, positions in zip(levels, self.paths(units, levels.start)):
            token_idx = (
                np.flatnonzero(positions >= 0)
                if any(self.units[:level])
                else slice(None)
            )
            yield token_idx, *self._split(self._picks(positions[token_idx], level))

    def member_counts(
        self, counts: UnitCounts, level: int, classes: np.ndarray
    ) -> np.ndarray:
        """Return the total count of each member's subtree, for the given classes of a level."""
        offsets = classes[:, None] * self.width + np.arange(self.width + 1)
        prefix_sums = 0
        for depth, num_units in enumerate(self.units[level:], level):
            prefix_sums += counts.before(
                sum(self.units[:depth]) + np.minimum(offsets, num_units)
            )
            offsets = np.maximum(offsets - num_units, 0) * self.width
        return np.diff(prefix_sums)

    def _picks(self, positions: np.ndarray, level: int) -> np.ndarray:
        """Convert positions within a level to global member ids."""
        return positions + sum(self.classes[:level]) * self.width

    def _split(self, member_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        class_ids = member_ids // self.width
        return class_ids.astype(np.int64), member_ids - class_ids * self.width


@dataclass(frozen=True)
class HierarchySection:
    """A subset of ``classes`` at each level from ``top`` down, with weights sized for ``outputs``."""

    tree: ClassHierarchy
    top: int
    classes: list[np.ndarray]
    outputs: int

    @property
    def levels(self) -> range:
        return range(self.top, self.top + len(self.classes))

    def priors(self, counts: UnitCounts) -> np.ndarray:
        """Return the log prior of each member: the log of its share of the class count."""
        level_counts = [
            self.tree.member_counts(counts, *args)
            for args in zip(self.levels, self.classes)
        ]
        member_counts = np.maximum(np.vstack(level_counts), 1e-12)
        return np.log(member_counts / member_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def places(self, class_ids: np.ndarray) -> np.ndarray:
        """Map global class ids to indices within this section."""
        return self._places.take(class_ids) if self.top else class_ids

    @cached_property
    def _places(self) -> np.ndarray:
        level_offsets = np.cumsum([0, *self.tree.classes])[self.top :]
        global_ids = np.concatenate(
            [offset + ids for offset, ids in zip(level_offsets, self.classes)]
        )
        local_indices = np.zeros(level_offsets[-1], np.min_scalar_type(len(global_ids)))
        local_indices[global_ids] = np.arange(len(global_ids))
        return local_indices
