"""Swap table partitions using renames, so that an interruption never loses or duplicates rows.

Each swap works in `_replacing/<number>`. New data is staged in its `new` subdirectory while the existing partitions
are moved to `old`. Moving `new` into the table commits the swap; until then, the old data remains authoritative
regardless of its location. After the commit it is archived in `_replaced/<number>` for the table owner to clean up.
"""

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillstream.sources.files import (
    glob_relative_paths,
    join_path,
    move_path,
    path_exists,
    remove_owned_folder,
)

UNDER_WAY, ARCHIVE = "_replacing", "_replaced"


def next_swap_number() -> int:
    """Return a timestamp-based swap number greater than those of earlier swaps."""
    return time.time_ns()


@dataclass(frozen=True)
class PartitionSwapManager:
    """Manage swaps of partitions matching `pattern` in the table at `path`. Only one job may swap at a time."""

    spark: SparkSession
    path: str
    pattern: str

    def exchange(
        self,
        number: int,
        old_partitions: Iterable[str],
        staging_dir: str,
        new_partition: str,
        keep_old: bool = True,
    ) -> None:
        """Replace `old_partitions` by moving `staging_dir` into the table as `new_partition`.

        Disable `keep_old` only if the caller wrote the old partitions itself during this run.
        """
        swap_dir = join_path(self.path, UNDER_WAY, str(number))
        move_path(self.spark, staging_dir, join_path(swap_dir, "new"))
        for partition in old_partitions:
            move_path(
                self.spark,
                join_path(self.path, partition),
                join_path(swap_dir, "old", partition),
            )
        move_path(
            self.spark, join_path(swap_dir, "new"), join_path(self.path, new_partition)
        )
        if keep_old:
            move_path(self.spark, swap_dir, join_path(self.path, ARCHIVE, str(number)))
        else:
            remove_owned_folder(self.spark, swap_dir)

    def displaced(self) -> list[tuple[str, str]]:
        """Return the name and current path of each partition moved out of the table by an uncommitted swap."""
        partitions = []
        for new_dir in glob_relative_paths(self.spark, self.path, f"{UNDER_WAY}/*/new"):
            old_dir = join_path(self.path, new_dir.removesuffix("new") + "old")
            partitions += [
                (name, join_path(old_dir, name))
                for name in glob_relative_paths(self.spark, old_dir, self.pattern)
            ]
        return partitions

    def recover(self) -> None:
        """Roll back uncommitted swaps left by an interrupted job and finalize committed ones."""
        if not path_exists(self.spark, join_path(self.path, UNDER_WAY)):
            return
        for name, path in self.displaced():
            move_path(self.spark, path, join_path(self.path, name))
        for number in glob_relative_paths(
            self.spark, join_path(self.path, UNDER_WAY), "*"
        ):
            move_path(
                self.spark,
                join_path(self.path, UNDER_WAY, number),
                join_path(self.path, ARCHIVE, number),
            )
