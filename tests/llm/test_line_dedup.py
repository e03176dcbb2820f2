"""Tests for the edit-distance join and line deduplication against brute-force references."""

import random
import string

import pytest

from chargelake.errors import ConfigurationError
from chargelake.llm import queries
from chargelake.llm.edit_distance import within_edit_distance
from chargelake.llm.line_dedup import remove_repeated_lines
from chargelake.operators.frames import create_literal_df
from chargelake.sources import scratch
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.brute_force import edit_distance, repeated_line_numbers
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)


def expected_rows(texts, max_edits: int, min_length: int) -> list[tuple]:
    rows = []
    for doc_id, removed_lines in enumerate(
        repeated_line_numbers(texts, max_edits, min_length)
    ):
        lines = texts[doc_id].split("\n")
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        rows.append((doc_id, deduplicated_text, len(lines), removed_lines))
    return rows


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab🔌", k=rng.randint(0, 20 + max_edits)))
        for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 3 * max_edits + 2), rng, "abc"))
        for text in texts
    ]
    result = create_literal_df(spark, pairs, "x string, y string").selectExpr(
        "x", "y", within_edit_distance("x", "y", max_edits)
    )
    assert_same_rows(
        result, [(*pair, edit_distance(*pair) <= max_edits) for pair in pairs]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_removes_near_duplicate_lines_of_all_lengths(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("abcé ", k=length))
        for length in range(3, 75)
        for _ in range(2)
    ]
    lines += [
        apply_random_edits(line, rng.randint(0, max_edits + 1), rng, "abé")
        for line in lines * 2
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)]
    deduplicated_df = remove_repeated_lines(
        documents(spark, texts), max_edits, min_length=6
    )
    assert_same_rows(deduplicated_df, expected_rows(texts, max_edits, 6))


def test_matches_ascii_lines_with_multibyte_near_duplicates(spark):
    rng, texts = random.Random(0), []
    for length in range(20, 140):
        ascii_line = "".join(rng.choices(string.ascii_lowercase, k=length))
        texts.append(
            "\n".join(
                rng.sample(
                    [ascii_line, apply_random_edits(ascii_line, 2, rng, "é語🔌")], 2
                )
            )
        )
    assert_same_rows(
        remove_repeated_lines(documents(spark, texts)), expected_rows(texts, 2, 20)
    )


def test_templated_lines_are_resegmented_and_tiled_without_python_udfs(
    spark, monkeypatch
):
    plans, original_write = [], scratch.written
    monkeypatch.setattr(
        scratch,
        "written",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    rng = random.Random(0)
    texts = [
        f"Posted by user {rng.randrange(10 ** rng.choice([5, 6]))} today"
        for _ in range(300)
    ]
    texts += [f"Section {letter} of the manual" for letter in string.ascii_letters]
    deduplicated_df = remove_repeated_lines(documents(spark, texts), tile_lines=30)
    assert_same_rows(deduplicated_df, expected_rows(texts, 2, 20))
    all_plans = "".join([*plans, get_physical_plan(deduplicated_df)])
    assert "variety" in all_plans
    assert not any(
        node in all_plans for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 12_000)
    short_lines = [f"{i:x}" for i in range(20_000)]
    rows = [
        (None, "first of all", "first of all", 1, []),
        (1, None, None, 0, []),
        (2, "", "", 1, []),
        (3, "yes\n\n \nyes\nyet\n\n \nfirst of all", "yes\n\n \nyet\n\n ", 8, [3, 7]),
        *[(4, long_line, long_line, 1, [])] * 2,
        (5, f"#{long_line[:-1]}", "", 1, [0]),
        (
            5,
            "\n".join(short_lines * 2),
            "\n".join(short_lines),
            40_000,
            list(range(20_000, 40_000)),
        ),
    ]
    ids, texts, *expected_columns = zip(*rows)
    docs = with_colliding_columns(documents(spark, texts, ids))
    deduplicated_df = remove_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.select("doc_id", "text", "n_lines", "removed_lines")
    assert_same_rows(result, zip(ids, *expected_columns))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        remove_repeated_lines(documents(spark, []), max_edits=3, min_length=3)


def test_repeated_lines_query_matches_brute_force(spark, small_data):
    docs = load_table(spark, small_data, "documents").orderBy("doc_id")
    expected = expected_rows(
        [text for (text,) in collect_tuples(docs.select("text"))], 2, 20
    )
    result = queries.repeated_lines(spark, small_data)
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )
