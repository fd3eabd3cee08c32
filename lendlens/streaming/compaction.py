"""Compaction for tables to which a stream appends one folder per micro-batch."""

from collections.abc import Sequence

from lendlens.sources.warehouse import Transform, Warehouse
from lendlens.tables import Table

MAX_FOLDERS = 6


def compact(
    warehouse: Warehouse,
    table: Table,
    merge_fn: Transform,
    partitions: Sequence = (None,),
) -> None:
    """Merge the newest folders of the table, or of each given partition, if over `MAX_FOLDERS`.

    Compaction is size-tiered: an older folder is included only once the newer ones together are at
    least as large. Small batches are therefore merged with each other, and a large folder is
    rewritten only when the data has doubled.
    """
    for partition in partitions:
        version = warehouse.version(table)
        folders = (
            version.folders_of([partition]) if table.partition_by else version.folders
        )
        if len(folders) <= MAX_FOLDERS:
            continue
        sizes = [warehouse.root.size(folder) for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        warehouse.rewrite(table, version, folders[start:], merge_fn)
