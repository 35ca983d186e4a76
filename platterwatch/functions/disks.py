"""Helpers to collect failed disks into ``(model, serial_number)`` arrays and format them as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
)


def collect_sorted_disks() -> Column:
    """Collect disks into an array sorted by model and serial number. Expects one row per disk."""
    return sort_array(collect_list(struct("model", "serial_number")))


def format_disks(disks: Column | str) -> Column:
    """Format disks as ``model, serial, model, serial, ...``, preserving array order."""
    return array_join(
        transform(disks, lambda disk: concat_ws(", ", disk.model, disk.serial_number)),
        ", ",
    )


def format_failures(entry: Column) -> Column:
    """Format a ranking entry as a report cell: ``2 (model, serial, model, serial)``. Nulls propagate."""
    return concat(
        entry.failures.cast("string"), lit(" ("), format_disks(entry.disks), lit(")")
    )
