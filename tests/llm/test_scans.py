"""Test benchmark contamination and license detection against brute force, using synthetic benchmark items."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from platterwatch.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    build_hamming_index,
    join_within_radius,
)
from platterwatch.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from platterwatch.llm.licenses import (
    ROWS_PER_BAND,
    bands_needed,
    find_licenses,
    label_licenses,
)
from platterwatch.operators import lookups
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_benchmark_df,
    make_documents_df,
    mutate_text,
    normalise_documents,
    generate_text,
    table,
)


def make_shingles(words: list[str]) -> list[str]:
    return [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]


def find_most_similar_window(text: str, item: str) -> tuple[float, int]:
    def total_weight(counts: Counter) -> int:
        return sum(len(shingle) * count for shingle, count in counts.items())

    words = text.split()
    size = len(item.split())
    item_shingles = Counter(make_shingles(item.split()))
    windows = [
        Counter(make_shingles(words[start : start + size]))
        for start in range(max(len(words) - size, 0) + 1)
    ]
    similarities = [
        total_weight(window & item_shingles) / total_weight(window | item_shingles)
        for window in windows
    ]
    return max(similarities), similarities.index(max(similarities))


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_find_leaks_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        (1, generate_text(1, 5)),
        (2, generate_text(2, 20)),
        (3, generate_text(3, 90)),
        (4, generate_text(3, 90)),
        (5, f"{generate_text(5, 7)} " * 4),
    ]
    variants = [
        mutate_text(item.strip(), num_edits, num_edits)
        for _, item in items
        for num_edits in (0, 1, 5)
    ]
    texts = [
        f"{generate_text(100 + n, n)} {variant} {generate_text(200 + n, n % 3 * 9)}"
        for n, variant in enumerate(variants)
    ]
    rows = list(
        enumerate(
            [*texts, generate_text(3, 86), generate_text(3, 40), generate_text(50, 300)]
        )
    )
    best_matches = [
        (doc_id, item_id, *find_most_similar_window(text, item))
        for doc_id, text in rows
        for item_id, item in items
    ]
    expected = [match for match in best_matches if match[2] >= 0.75]

    assert any(match[2] < 1 for match in expected) and any(
        0.4 < match[2] < 0.75 for match in best_matches
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            ).drop("distance")
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(radius=3, blocks=4)],
    ids=["probed", "exact"],
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, settings):
    def to_int64(bits: int) -> int:
        return bits - (bits >> 63 << 64)

    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(12)]
    round_robin_bits = [
        block_start + offset
        for offset in range(8)
        for block_start, _ in settings.block_bounds
    ]
    bit_flips = [
        bits
        for count in range(settings.radius + 3)
        for bits in (round_robin_bits[:count], rng.sample(range(64), count))
    ]
    probes = [
        fingerprint ^ sum(1 << bit for bit in bits)
        for fingerprint in fingerprints
        for bits in bit_flips
    ]
    items_df, windows_df = (
        table(
            spark,
            enumerate(map(to_int64, values)),
            **{id_column: pa.int64()},
            fingerprint=pa.int64(),
        )
        for id_column, values in (("item", fingerprints), ("probe", probes))
    )
    distances = [
        (p, i, (probe ^ fingerprint).bit_count())
        for p, probe in enumerate(probes)
        for i, fingerprint in enumerate(fingerprints)
    ]
    matches_df = join_within_radius(
        windows_df, build_hamming_index(items_df, settings), settings
    )
    assert collect_sorted_rows(matches_df, "probe", "item", "distance") == [
        pair for pair in distances if pair[2] <= settings.radius
    ]


def test_leak_detection_ignores_case_punctuation_and_position(spark):
    item = generate_text(1, 20)
    rows = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{LONG_TEXT} {item}"),
        (3, item),
        (3, item),
        (3, "clean"),
        *EDGE_CASE_DOCUMENTS,
    ]
    invalid_items = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, dict(EDGE_CASE_DOCUMENTS)[-2]),
    ]
    docs_df = make_documents_df(spark, rows)
    items_df = make_benchmark_df(
        spark, [(8, item), (7, item), (7, item), *invalid_items]
    )
    expected_clean = [
        (doc_id, False, 0, None, 0.0)
        for doc_id in dict(normalise_documents(EDGE_CASE_DOCUMENTS))
    ]
    assert collect_sorted_rows(flag_contaminated(docs_df, items_df)) == sorted(
        expected_clean + [(n, True, 2, 7, 1.0) for n in (1, 2, 3)]
    )

    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [
        (doc_id,) for doc_id, _ in normalise_documents(EDGE_CASE_DOCUMENTS)
    ]


def test_find_leaks_handles_very_long_items(spark):
    item = generate_text(1, 3000)
    repetitive_text = "la " * 50_000
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(2, 1001)} {item} {generate_text(3, 900)}"),
            (2, LONG_TEXT),
            (3, repetitive_text),
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, [(1, item), (2, LONG_TEXT), (3, repetitive_text)]),
    )
    assert collect_sorted_rows(leaks_df) == [
        (1, 1, 1.0, 1001, 0),
        (2, 2, 1.0, 0, 0),
        (3, 3, 1.0, 0, 0),
    ]


def test_sliding_window_similarity_is_exact_with_repeated_shingles(spark):
    def generate_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "bcd"], k=num_words))

    rng = random.Random(5)
    items = list(enumerate(map(generate_repetitive_text, (6, 30, 30, 55))))
    rows = list(
        enumerate(
            [
                *map(generate_repetitive_text, (5, 29, 30, 31, 54, 120, 400)),
                " ".join(item for _, item in items),
            ]
        )
    )
    best_matches = [
        (doc_id, item_id, *find_most_similar_window(text, item))
        for doc_id, text in rows
        for item_id, item in items
    ]
    max_radius_settings = LeakSettings(similarity=0.4, radius=64, blocks=32)
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        max_radius_settings,
    )
    assert collect_sorted_rows(leaks_df.drop("distance")) == [
        match for match in best_matches if match[2] >= 0.4
    ]


def test_empty_inputs_produce_no_leaks_or_licenses(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()
    assert label_licenses(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        label_licenses(
            make_documents_df(spark, rows), [LicenseTemplate("none", "none", "...")]
        )
    ) == [(1, 0, "", 0.0)]


def test_templates_match_at_any_offset_and_are_distinguished_within_family(spark):
    cases = [
        (template, offset) for template in COMMON_TEMPLATES for offset in (0, 1, 7, 12)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, offset)}\n# {template.text.upper()}. {generate_text(n, offset % 2)}",
        )
        for n, (template, offset) in enumerate(cases)
    ]
    licenses_df = find_licenses(make_documents_df(spark, rows))
    assert collect_sorted_rows(licenses_df, "doc_id", "license", "containment") == [
        (n, case[0].license, 1.0) for n, case in enumerate(cases)
    ]


def test_containment_matches_brute_force_on_modified_notices(spark):
    notice = generate_text(1, 44)
    words = notice.split()
    notice_shingles = set(make_shingles(notice.split()))
    variants = [mutate_text(notice, n, n % 4) for n in range(40)] + [
        " ".join(words[:count]) for count in (33, 34)
    ]
    variants += [" ".join([*words[:20], generate_text(2, 10), *words[20:]])]
    rows = [
        (n, f"{generate_text(100 + n, n)} {text} {generate_text(200 + n, 30)}")
        for n, text in enumerate(variants)
    ]
    scores = [
        (
            doc_id,
            len(notice_shingles.intersection(make_shingles(text.split())))
            / len(notice_shingles),
        )
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, containment) for doc_id, containment in scores if containment >= 0.75
    ]

    assert 20 < len(expected) < len(rows) and (41, 0.75) in expected
    licenses_df = find_licenses(
        make_documents_df(spark, rows), [LicenseTemplate("own", "own", notice)]
    )
    assert collect_sorted_rows(licenses_df, "doc_id", "containment") == expected


def test_each_document_is_labelled_once_with_all_its_licenses(spark):
    mit_notice = "Released under the MIT License."
    reserved_notice = "All rights reserved."
    rows = [
        (1, mit_notice),
        (1, mit_notice),
        (1, reserved_notice),
        (2, f"{LONG_TEXT} {reserved_notice}"),
        (3, "All rights are reserved"),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [
        (1, 2, "MIT, all-rights-reserved", 1.0),
        (2, 1, "all-rights-reserved", 1.0),
    ]
    expected += [
        (doc_id, 0, "", 0.0)
        for doc_id in (3, *dict(normalise_documents(EDGE_CASE_DOCUMENTS)))
    ]
    assert collect_sorted_rows(
        label_licenses(make_documents_df(spark, rows))
    ) == sorted(expected)


@pytest.mark.parametrize("similarity", [0.2, 0.375, 0.9])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = bands_needed(similarity, 1e-4)
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most"):
        find_licenses(
            make_documents_df(spark, []), [LicenseTemplate("long", "long", LONG_TEXT)]
        )
