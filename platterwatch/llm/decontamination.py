"""Finding benchmark items in documents, by SimHash fingerprints of item-sized windows. Built-in functions only.

A window is as many consecutive words of a document as an item has. Fingerprints are searched by multi-index hashing
(Norouzi et al., 2012): if two differ in at most ``radius`` bits, then in one of their ``blocks`` they differ in at most
``radius // blocks``. Whatever that finds is verified on the shingles themselves.

A window starts at every word, for items of any length. Neighbouring windows travel together as a *stretch* of text.
From one to the next a shingle enters and a shingle leaves, so fingerprints and similarities are running sums, and a
leak costs its length and not the square of it.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lead,
    least,
    length,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from platterwatch.llm.corpus import select_texts, exclude_documents
from platterwatch.llm.words import (
    slice_passage,
    shingle_hash,
    shingle_starts,
    split_words,
)
from platterwatch.llm.workspace import Workspace
from platterwatch.operators.common import spread_by
from platterwatch.operators.lookups import broadcast_if_small, look_up

# What tells stretches apart. The windows of one have ``size`` shingles and start ``shift`` words after its ``first``.
_SPAN_COLUMNS = ["doc_id", "size", "first", "content"]

_FINGERPRINT_BITS = 64

# A million words of 64 bits. With five million shingles in them, about one in a hundred others gets through.
_BLOOM_WORD_INDEX_BITS = 20


@dataclass(frozen=True)
class LeakSettings:
    """A window leaks an item at a weighted Jaccard ``similarity`` of their ``width``-word shingles.

    A shingle weighs its length in characters each time that it occurs, so runs of short common words count least.
    At a similarity of 0.75 fingerprints differ in 11 bits on average, and 98% lie within the default ``radius``.
    At 0.9 all but one in 20,000 do, and an exact quotation always does.
    """

    similarity: float = 0.75
    width: int = 5
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or self.width < 1
            or self.radius < 0
            or not 2 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                "similarity must be in (0, 1], width positive, radius not negative and blocks 2 to 64"
            )

    @property
    def block_bounds(self) -> list[tuple[int, int]]:
        """The first bit of each block and that of the next."""
        return list(
            pairwise(
                _FINGERPRINT_BITS * block // self.blocks
                for block in range(self.blocks + 1)
            )
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that each document holds.

    Returns ``doc_id``, ``item_id``, and the ``similarity``, ``first_word`` and fingerprint ``distance`` of the most
    similar window, the earliest on a tie. A document shorter than an item is one window.

    Documents and items with fewer words than a shingle, such as null and empty ones, match nothing, nor do rows without
    an id. Rows with one id are all searched and reported together. Empty tables give no leaks.
    """
    with Workspace(docs.sparkSession, "leaks") as work:
        items = _prepare_benchmark_items(benchmark, settings, work)
        stretches = work.store(_extract_candidate_passages(docs, items, settings, work))
        windows = spread_by(
            work.store(_compute_simhashes(stretches, settings.width)), *_SPAN_COLUMNS
        )
        near = work.store(
            join_within_radius(
                windows, work.store(build_hamming_index(items, settings)), settings
            )
        )

        originals = items.select(
            "item", "item_id", col("passage").alias("item_passage")
        )
        pairs = (
            near.select(*_SPAN_COLUMNS, "item")
            .distinct()
            .join(stretches.hint("merge"), _SPAN_COLUMNS)
        )
        similarities = _compute_weighted_jaccard(
            look_up(pairs, originals, ["item"]), settings.width
        )
        verified = near.join(
            similarities.hint("merge"), [*_SPAN_COLUMNS, "item", "shift"]
        )
        match = struct(
            (-col("similarity")).alias("unlike"),
            expr("first + shift AS first_word"),
            "distance",
        )
        best = verified.groupBy("doc_id", "item_id").agg(F.min(match).alias("best"))
        leaks = best.select(
            "doc_id",
            "item_id",
            (-col("best.unlike")).alias("similarity"),
            "best.first_word",
            "best.distance",
        )
        return work.result(leaks.filter(col("similarity") >= settings.similarity))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """One row per id: whether it is ``contaminated``, its ``n_items``, and the best ``item_id`` and ``similarity``."""
    leaks = find_leaks(docs, benchmark, settings).groupBy("doc_id")
    leaks = leaks.agg(
        F.count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    flagged = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, but for the ids in which ``find_leaks`` finds anything."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def build_hamming_index(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """For each ``size``, ``block`` and ``value``, the ``items`` and ``fingerprints`` whose block is near that value."""

    def flips(bits: int) -> Column:
        counts = range(settings.radius // settings.blocks + 1)
        masks = (
            sum(1 << bit for bit in chosen)
            for count in counts
            for chosen in combinations(range(bits), count)
        )
        return F.split(lit(",".join(map(str, masks))), ",").cast("array<long>")

    masks = array(*(flips(stop - first) for first, stop in settings.block_bounds))
    blocks = items.select(
        "item", "size", "fingerprint", _explode_fingerprint_blocks(settings)
    )
    nearby = blocks.withColumn("flip", explode(masks[col("block")]))
    entries = nearby.groupBy(
        "size", "block", col("value").bitwiseXOR(col("flip")).alias("value")
    )
    entries = entries.agg(collect_list(struct("item", "fingerprint")).alias("entries"))
    return entries.selectExpr(
        "size",
        "block",
        "value",
        "entries.item AS items",
        "entries.fingerprint AS fingerprints",
    )


def join_within_radius(
    windows: DataFrame, index: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Pair each window, once, with every ``item`` of its ``size`` whose ``distance`` is within the radius."""
    probes = look_up(
        windows.select("*", _explode_fingerprint_blocks(settings)),
        index,
        ["size", "block", "value"],
    )
    met = probes.select(
        *windows.columns, "block", inline(arrays_zip("items", "fingerprints"))
    )
    difference = col("fingerprint").bitwiseXOR(col("fingerprints"))
    is_near = [
        bit_count(block) <= settings.radius // settings.blocks
        for block in _fingerprint_blocks(difference, settings)
    ]
    is_first_meeting = col("block") == array_position(array(*is_near), True) - 1
    met = met.filter((bit_count(difference) <= settings.radius) & is_first_meeting)
    return met.select(
        *windows.columns,
        col("items").alias("item"),
        bit_count(difference).alias("distance"),
    )


def _fingerprint_blocks(fingerprint: Column, settings: LeakSettings) -> list[Column]:
    return [
        shiftrightunsigned(fingerprint, first).bitwiseAND(2 ** (stop - first) - 1)
        for first, stop in settings.block_bounds
    ]


def _explode_fingerprint_blocks(settings: LeakSettings) -> Column:
    return posexplode(array(*_fingerprint_blocks(col("fingerprint"), settings))).alias(
        "block", "value"
    )


def _explode_shingles(passages: DataFrame, width: int) -> DataFrame:
    """A row for each ``shingle`` of each ``passage``, with its ``start``, ``hash`` and ``weight``.

    Of the passage only ``n_shingles`` stays. Unlike functions over arrays, sums over such rows run in generated code.
    """
    words, start = col("words"), col("start")
    rows = passages.withColumn("words", F.split("passage", " ")).withColumn(
        "n_shingles", F.size(words) - width + 1
    )
    rows = rows.withColumn("start", explode(shingle_starts(words, width)))
    rows = rows.withColumns(
        {
            "shingle": slice_passage(words, start, width),
            "hash": shingle_hash(words, start, width),
        }
    )
    return rows.withColumn("weight", length("shingle").cast("long")).drop(
        "passage", "words"
    )


def _shingle_weight_deltas(shingles: DataFrame) -> DataFrame:
    """Two rows per shingle: the ``change`` in weight at the ``shift`` where it enters a window, and where it leaves."""
    enters = expr("struct(greatest(start - size + 1, 0) AS shift, weight AS change)")
    leaves = expr("struct(start + 1 AS shift, -weight AS change)")
    return shingles.select("*", inline(array(enters, leaves)))


def _sliding_window_deltas(passages: DataFrame, width: int) -> DataFrame:
    """What changes while a window of ``size`` shingles slides over each ``passage``. Every ``shift`` has a row."""
    return _shingle_weight_deltas(_explode_shingles(passages, width)).filter(
        "shift <= greatest(n_shingles - size, 0)"
    )


def _compute_simhashes(passages: DataFrame, width: int) -> DataFrame:
    """For each ``shift`` of a window over each ``passage``, the ``fingerprint`` that its shingles vote for."""
    keys = passages.drop("passage").columns
    so_far = Window.partitionBy(*keys).orderBy("shift")
    votes = (
        expr(f"sum(change * (2 * getbit(hash, {bit}) - 1))").over(so_far)
        for bit in range(_FINGERPRINT_BITS)
    )
    bits = (shiftleft((vote > 0).cast("long"), bit) for bit, vote in enumerate(votes))
    fingerprint = reduce(lambda lower, bit: lower.bitwiseOR(bit), bits).alias(
        "fingerprint"
    )
    return (
        _sliding_window_deltas(spread_by(passages, *keys), width)
        .select(*keys, "shift", fingerprint)
        .distinct()
    )


def _compute_weighted_jaccard(pairs: DataFrame, width: int) -> DataFrame:
    """For each ``shift`` of a window over a ``passage``, its weighted Jaccard ``similarity`` to ``item_passage``."""
    keys = pairs.drop("passage", "item_passage").columns
    both = posexplode(array("passage", "item_passage")).alias("side", "passage")
    steps = _sliding_window_deltas(
        spread_by(pairs, *keys).select(*keys, both), width
    ).groupBy(*keys, "shingle", "shift")
    steps = steps.agg(
        expr("sum(change * (1 - side)) AS in_window"),
        expr("sum(change * side) AS in_item"),
    )

    of_shingle = Window.partitionBy(*keys, "shingle").orderBy("shift")
    held, wanted = (F.sum(side).over(of_shingle) for side in ("in_window", "in_item"))
    gain = least(held, wanted) - least(held - col("in_window"), wanted - col("in_item"))

    so_far = Window.partitionBy(*keys).orderBy("shift")
    similarity = F.sum("gain").over(so_far) / expr(
        "sum(in_window + in_item - gain)"
    ).over(so_far)
    return (
        steps.withColumn("gain", gain)
        .select(*keys, "shift", similarity.alias("similarity"))
        .distinct()
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: LeakSettings, work: Workspace
) -> DataFrame:
    """The different usable items, each with a key, its words as a ``passage`` and its ``size`` in shingles."""
    words = benchmark.select(
        "item_id", split_words(col("text").cast("string")).alias("words")
    ).dropna()
    size = F.size("words") - settings.width + 1
    items = words.select(
        "item_id", array_join("words", " ").alias("passage"), size.alias("size")
    ).filter("size > 0")
    items = items.withColumn("item", xxhash64("item_id", "passage")).distinct()
    fingerprints = _compute_simhashes(items.drop("item_id"), settings.width).select(
        "item", "fingerprint"
    )
    return work.store(items.join(fingerprints.hint("merge"), "item"))


def _index_item_shingles(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """For each shingle its ``weight``, the ``sizes`` of items that hold it, and the ``lightest`` item of each size."""
    shingles = _explode_shingles(
        items.select("item", "size", "passage"), settings.width
    )
    totals = shingles.groupBy("item").agg(F.sum("weight").alias("total"))
    per_size = shingles.join(totals.hint("merge"), "item").groupBy(
        col("hash").alias("shingle"), "size"
    )
    per_size = per_size.agg(
        F.max("weight").alias("weight"), F.min("total").alias("total")
    )
    merged = per_size.groupBy("shingle").agg(
        F.max("weight").alias("weight"),
        collect_list(struct("size", "total")).alias("holders"),
    )
    return merged.selectExpr(
        "shingle", "weight", "holders.size AS sizes", "holders.total AS lightest"
    )


def _apply_bloom_filter(shingles: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose ``shingle`` may be ``known``, by a Bloom filter with three bits in one word.

    Unlike the benchmark's shingles, the filter is small enough to broadcast however large the benchmark is.
    """
    word = shiftrightunsigned(
        "shingle", _FINGERPRINT_BITS - _BLOOM_WORD_INDEX_BITS
    ).alias("word")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    sieve = broadcast(known.groupBy(word).agg(bit_or(bits).alias("sieve")))
    passed = (
        shingles.select("*", word)
        .join(sieve, "word")
        .filter(col("sieve").bitwiseAND(bits) == bits)
    )
    return passed.select(*shingles.columns)


def _extract_candidate_passages(
    docs: DataFrame, items: DataFrame, settings: LeakSettings, work: Workspace
) -> DataFrame:
    """Each different stretch whose windows could be similar to an item, with its words as a ``passage``."""
    words = col("words")
    first = col("first")
    size = col("size")
    split = select_texts(docs).select("doc_id", split_words("text").alias("words"))
    shingles = split.withColumn("start", explode(shingle_starts(words, settings.width)))
    shingles = shingles.select(
        "doc_id",
        "start",
        shingle_hash(words, col("start"), settings.width).alias("shingle"),
    )
    known = work.store(_index_item_shingles(items, settings))
    promising = work.store(
        _find_candidate_spans(
            look_up(
                work.store(_apply_bloom_filter(shingles, known)), known, ["shingle"]
            ),
            settings,
        )
    )

    reread = (
        select_texts(docs)
        .join(broadcast_if_small(promising), "doc_id")
        .withColumn("words", split_words("text"))
    )
    stretches = reread.select(
        "doc_id", "words", inline(arrays_zip("size", "first", "last"))
    )
    # Only the first window of a text may reach past its end.
    stretches = stretches.filter(
        when(first > 0, first + size - 1).otherwise(0) + settings.width <= F.size(words)
    )
    text = slice_passage(words, first, col("last") - first + size + settings.width - 1)
    stretches = stretches.withColumn("passage", text).withColumn(
        "content", xxhash64("passage")
    )
    return stretches.select(*_SPAN_COLUMNS, "passage").distinct()


def _find_candidate_spans(hits: DataFrame, settings: LeakSettings) -> DataFrame:
    """Per document, lists of the ``size`` and of the ``first`` and ``last`` window of each stretch to examine.

    Every window of every size is considered. One is passed over only if all its shingles that occur in any item of
    that size together weigh too little for the lightest such item that the document touches, so nothing similar is
    lost. A stretch has at most ``size`` windows, so a page that lists many items is not compared whole with each.
    """
    sized = hits.select(
        "doc_id", "start", "weight", inline(arrays_zip("sizes", "lightest"))
    )
    steps = _shingle_weight_deltas(sized.withColumnRenamed("sizes", "size")).groupBy(
        "doc_id", "size", "shift"
    )
    steps = steps.agg(
        F.sum("change").alias("change"), F.min("lightest").alias("lightest")
    )
    whole = Window.partitionBy("doc_id", "size")
    bound = F.sum("change").over(whole.orderBy("shift")) / F.min("lightest").over(whole)
    return (
        steps.withColumns(
            {"bound": bound, "until": lead("shift").over(whole.orderBy("shift")) - 1}
        )
        .filter(col("bound") >= settings.similarity)
        .withColumn("shift", explode(sequence("shift", "until")))
        .groupBy("doc_id", "size", expr("shift DIV size"))
        .agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
        .groupBy("doc_id")
        .agg(collect_list(struct("size", "first", "last")).alias("stretches"))
        .select("doc_id", "stretches.size", "stretches.first", "stretches.last")
    )
