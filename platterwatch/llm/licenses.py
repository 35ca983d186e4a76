"""License notice detection using MinHash LSH over overlapping windows. Uses only built-in Spark functions.

Each template length has its own window grid. Windows overlap enough that a notice fits entirely in one of them, even
with 25% more words inserted. The number of bands is derived from the minimum Jaccard similarity between such a window
and its template.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from platterwatch.llm.corpus import select_texts
from platterwatch.llm.groups import get_shuffle_partitions
from platterwatch.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from platterwatch.llm.words import (
    slice_passage,
    shingle_hash,
    shingle_starts,
    build_shingles,
    split_words,
)
from platterwatch.sources.scratch import materialize

# Templates are broadcast to every executor, at a few hundred bytes per word. Each is a distinctive excerpt rather than
# a full license, because every matching word generates the candidate windows around it.
MAX_TEMPLATE_CHARS = 2**12
MAX_TOTAL_CHARS = 2**19

ROWS_PER_BAND = 2

_GRID_COLUMNS = ["width", "stride", "span"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    containment: float = 0.75,
    miss: float = 1e-4,
) -> DataFrame:
    """Find licenses for which a document window contains at least a ``containment`` fraction of a template's shingles.

    Returns ``doc_id``, ``license``, the exact ``containment``, and the ``first_word`` and ``passage`` of the earliest
    best-matching window. The LSH false negative probability is at most ``miss``. Shingles have five words, and a
    shorter template is a single shingle. Only the licenses with the highest containment in each family are reported,
    including ties.

    Null and empty texts match no license, and rows with a null id are skipped. Rows that share an id are all searched
    and reported together. Templates without words match nothing.
    """
    if not 0 < containment <= 1 or not 0 < miss < 1:
        raise ValueError("containment must be in (0, 1] and miss in (0, 1)")
    lengths = [len(template.text) for template in templates]
    if max(lengths, default=0) > MAX_TEMPLATE_CHARS or sum(lengths) > MAX_TOTAL_CHARS:
        raise ValueError(
            f"templates may have at most {MAX_TEMPLATE_CHARS} characters, and {MAX_TOTAL_CHARS} together"
        )
    templates_df = materialize(
        _prepare_templates(docs.sparkSession, templates), "templates"
    )
    min_overlap = ceil(size("shingles") * containment - 1e-9)
    min_similarity, prefix_length = templates_df.agg(
        F.min(min_overlap / (col("span") + size("shingles") - min_overlap)),
        F.min("width"),
    ).first()
    num_bands = bands_needed(min_similarity or 1.0, miss)

    band_index = _explode_lsh_bands(templates_df, num_bands).select("band", "template")
    candidates = _explode_lsh_bands(
        _with_shingles(_find_candidate_windows(docs, templates_df, prefix_length or 1)),
        num_bands,
    ).join(broadcast(band_index), "band")
    candidates = _with_shingles(
        candidates.select(
            "doc_id", "first_word", "passage", "width", "template"
        ).distinct()
    )
    template_shingles = broadcast(
        templates_df.select(
            "template", "license", "family", col("shingles").alias("wanted")
        )
    )
    containment_score = size(array_intersect("wanted", "shingles")) / size("wanted")
    ranked_matches = (
        candidates.join(template_shingles, "template")
        .groupBy("doc_id", "family", "license")
        .agg(
            F.min(
                struct((-containment_score).alias("lack"), "first_word", "passage")
            ).alias("best")
        )
        .withColumn("containment", -col("best.lack"))
        .filter(col("containment") >= containment)
        .withColumn(
            "place",
            rank().over(
                Window.partitionBy("doc_id", "family").orderBy(desc("containment"))
            ),
        )
    )
    return ranked_matches.filter("place = 1").select(
        "doc_id", "license", "containment", "best.first_word", "best.passage"
    )


def label_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES
) -> DataFrame:
    """Return one row per id with ``n_licenses``, the sorted names as ``licenses``, and the maximum ``containment``."""
    doc_licenses = find_licenses(docs, templates).groupBy("doc_id")
    doc_licenses = doc_licenses.agg(
        count("*").alias("n_licenses"),
        array_join(sort_array(collect_list("license")), ", ").alias("licenses"),
        F.max("containment").alias("containment"),
    )
    labelled = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(doc_licenses, "doc_id", "left")
    )
    return labelled.fillna({"n_licenses": 0, "licenses": "", "containment": 0.0})


def bands_needed(similarity: float, miss: float) -> int:
    """Return the minimum number of LSH bands for a false negative rate of at most ``miss`` at this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss) / math.log1p(-(similarity**ROWS_PER_BAND)))
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the templates with their shingles and window grid: one window of ``span`` shingles per ``stride`` words."""
    templates_json = json.dumps(
        [
            {"template": template_id, **template._asdict()}
            for template_id, template in enumerate(templates)
        ]
    )
    rows = from_json(
        lit(templates_json),
        "array<struct<template:int,license:string,family:string,text:string>>",
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .withColumn("words", split_words("text"))
    )
    tokenized = tokenized.filter(size("words") > 0).withColumn(
        "width", least(size("words"), lit(5))
    )
    num_shingles = size("words") - col("width") + 1
    stride = ceil(num_shingles / 2).cast("int")
    span = num_shingles + floor(num_shingles / 4).cast("int") + stride - 1
    return _with_shingles(
        tokenized.withColumns(
            {"stride": stride, "span": span, "passage": array_join("words", " ")}
        )
    )


def _with_shingles(passages: DataFrame) -> DataFrame:
    tokenized = passages.withColumn("words", split("passage", " "))
    return tokenized.withColumn(
        "shingles", array_distinct(build_shingles(col("words"), col("width")))
    ).drop("words")


def _explode_lsh_bands(shingled: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per band of the MinHash signature, hashed with the grid columns into a ``band`` join key."""

    def minhash(band: Column, row: int) -> Column:
        return array_min(
            transform(
                "hashes", lambda shingle: xxhash64(shingle, band * ROWS_PER_BAND + row)
            )
        )

    def band_key(band: Column) -> Column:
        return xxhash64(
            *_GRID_COLUMNS, band, *(minhash(band, row) for row in range(ROWS_PER_BAND))
        )

    hashed = shingled.withColumn(
        "hashes", transform("shingles", lambda shingle: xxhash64(shingle))
    )
    return hashed.withColumn(
        "band", explode(transform(sequence(lit(0), lit(num_bands - 1)), band_key))
    )


def _find_candidate_windows(
    docs: DataFrame, templates_df: DataFrame, prefix_length: int
) -> DataFrame:
    """Return the windows that share a shingle with a template on the same grid. No other window can match a band.

    Shingles of all widths are matched in a single join on their first ``prefix_length`` words.
    """
    words = col("words")
    start = col("start")
    stride = col("stride")
    shingles = templates_df.select(
        *_GRID_COLUMNS, explode("shingles").alias("shingle")
    ).distinct()
    shingles = shingles.withColumn(
        "lead", shingle_hash(split("shingle", " "), lit(0), prefix_length)
    )
    positions = select_texts(docs).select("doc_id", split_words("text").alias("words"))
    positions = positions.withColumn(
        "start", explode(shingle_starts(words, prefix_length))
    )
    join_condition = shingle_hash(words, start, prefix_length) == col("lead")
    join_condition &= slice_passage(words, start, col("width")) == col("shingle")

    first_window_start = (
        ceil(greatest(start - col("span") + 1, lit(0)) / stride).cast("int") * stride
    )
    windows = positions.join(broadcast(shingles), join_condition)
    windows = windows.withColumn(
        "first_word", explode(sequence(first_window_start, start, stride))
    )
    text = slice_passage(words, col("first_word"), col("span") + col("width") - 1)
    windows = windows.select(
        "doc_id", "first_word", *_GRID_COLUMNS, text.alias("passage")
    )
    # Windows are small but expensive to hash, so AQE must not coalesce their partitions. No later step shuffles again.
    return windows.repartition(get_shuffle_partitions(docs), "doc_id").distinct()
