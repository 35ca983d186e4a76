"""Groups of vaults that are connected by disks moving between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
)

from platterwatch.operators.common import filter_not_null
from platterwatch.operators.components import connected_components
from platterwatch.operators.lookups import look_up
from platterwatch.sources.scratch import materialize

# Number of salt values used to spread one high-degree serial number's cohorts across tasks.
_SALT_BUCKETS = 16


def find_exchange_groups(readings: DataFrame, degree_threshold: int = 16) -> DataFrame:
    """Return each vault's ``group_id``, ``group_size`` and count of ``neighbours`` (vaults it shares a disk with).

    A placeholder serial number may appear in every vault, so a self-join on it would be quadratic. Connected components
    only need an edge from each of a disk's vaults to its minimum vault ID. Neighbours of high-degree serial numbers
    (those in more than ``degree_threshold`` vaults) are counted with bitmaps, which gives the same result.
    """
    disk_vaults = materialize(
        filter_not_null(readings, "vault_id")
        .select("serial_number", "vault_id")
        .distinct(),
        "stays",
    )
    valid_disk_vaults = disk_vaults.filter(col("serial_number") != "")
    moved_disks = (
        valid_disk_vaults.groupBy("serial_number")
        .agg(F.min("vault_id").alias("lowest"), count("*").alias("vaults"))
        .filter(col("vaults") > 1)
    )
    moves = materialize(valid_disk_vaults.join(moved_disks, "serial_number"), "moves")
    groups = connected_components(
        disk_vaults.select(col("vault_id").alias("node")).distinct(),
        moves.select(col("vault_id").alias("node"), col("lowest").alias("other")),
    ).toDF("vault_id", "group_id", "group_size")
    is_high_degree = col("vaults") > degree_threshold
    neighbour_counts = _count_neighbours(
        moves.filter(~is_high_degree), moves.filter(is_high_degree)
    )
    return groups.join(neighbour_counts, "vault_id", "left").fillna({"neighbours": 0})


def _count_neighbours(
    low_degree_moves: DataFrame, high_degree_moves: DataFrame
) -> DataFrame:
    """Count distinct neighbours per vault, using a self-join for low-degree serial numbers and bitmaps for the rest."""
    disk_vaults = low_degree_moves.select("serial_number", "vault_id")
    edges = disk_vaults.join(
        disk_vaults.toDF("serial_number", "other"), "serial_number"
    ).filter("vault_id <> other")
    edges = edges.select("vault_id", "other").distinct()
    if high_degree_moves.isEmpty():
        return edges.groupBy("vault_id").agg(count("*").alias("neighbours"))

    # Surrogate IDs are consecutive within each partition, which keeps the bitmaps dense even if vault IDs are sparse.
    cohorts = materialize(
        _assign_cohorts(high_degree_moves).withColumn(
            "number", monotonically_increasing_id() + 1
        ),
        "cohorts",
    )
    cohorts = cohorts.withColumns(
        {"bucket": bitmap_bucket_number("number"), "bit": bitmap_bit_position("number")}
    )
    bitmaps = materialize(
        _build_neighbour_bitmaps(high_degree_moves.join(cohorts, "vault_id")), "reach"
    )
    bitmap_counts = bitmaps.groupBy("cohort").agg(
        (F.sum(bitmap_count("bitmap")) - 1).alias("neighbours")
    )

    is_in_bitmap = expr(
        "getbit(int(conv(hex(substr(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"
    )
    extra_counts = (
        edges.join(cohorts.select("vault_id", "cohort"), "vault_id", "left")
        .join(
            cohorts.select(col("vault_id").alias("other"), "bucket", "bit"),
            "other",
            "left",
        )
        .transform(look_up, bitmaps, ["cohort", "bucket"], "left")
        .select(
            "vault_id",
            (~coalesce(is_in_bitmap, lit(False))).cast("long").alias("neighbours"),
        )
    )
    partial_counts = (
        cohorts.join(bitmap_counts, "cohort")
        .select("vault_id", "neighbours")
        .union(extra_counts)
    )
    return partial_counts.groupBy("vault_id").agg(
        F.sum("neighbours").alias("neighbours")
    )


def _build_neighbour_bitmaps(disk_vaults: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per cohort and ``bucket`` of the vaults in which any of the cohort's serial numbers appear."""
    disk_bitmaps = disk_vaults.groupBy("serial_number", "bucket").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    salted_bitmaps = disk_bitmaps.withColumn(
        "salt", explode(lit(list(range(_SALT_BUCKETS))))
    )
    cohort_serials = disk_vaults.filter("vault_id = cohort").select(
        "serial_number", "cohort"
    )
    cohort_bitmaps = cohort_serials.withColumn(
        "salt", pmod(F.hash("cohort"), lit(_SALT_BUCKETS))
    ).join(salted_bitmaps, ["serial_number", "salt"])
    return cohort_bitmaps.groupBy("cohort", "bucket").agg(
        bitmap_or_agg("bitmap").alias("bitmap")
    )


def _assign_cohorts(high_degree_moves: DataFrame) -> DataFrame:
    """Group vaults with identical sets of high-degree serial numbers into a ``cohort``, keyed by the minimum vault ID.

    Each set is fingerprinted by summing its members' 96-bit digests, which avoids collecting them into a list.
    """
    digest = sha2("serial_number", 256)
    digest_parts = [
        conv(digest.substr(start, 12), 16, 10).cast("decimal(20,0)")
        for start in (1, 13)
    ]
    signatures = high_degree_moves.groupBy("vault_id").agg(
        struct(*map(F.sum, digest_parts)).alias("signature")
    )
    cohort_ids = signatures.groupBy("signature").agg(F.min("vault_id").alias("cohort"))
    return signatures.join(cohort_ids, "signature").drop("signature")
