"""Tests for detecting verbatim and re-parameterised benchmark leaks, using synthetic questions."""

import random

import pyarrow as pa

from forgelake.llm.decontamination import drop_leaks, find_leaks
from forgelake.llm.templates import LITERAL, NAME, NUMBER, UNIT, canonicalize
from forgelake.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

QUESTION_TEMPLATE = "{} walks {} {} to school with {} and then {} walks {} {} back home. How much further than {} did {} go today?"
QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 3, "miles", "Ben", "Anna", 3, "miles", "Ben", "Anna"
)
INSTRUCTION = "answer the following question as briefly as you can and then give your reasons in full"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "name the largest moon of saturn"),
    (3, "yes or no"),
    (4, " ".join(map(str, range(100, 120)))),
    (5, None),
    (6, ""),
    (7, QUESTION),
    (
        None,
        "an item without any id is still an item that must not be found in the corpus",
    ),
    *((n, f"{INSTRUCTION} topic{n}") for n in range(100, 600)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def test_canonicalize_assigns_slot_types():
    kinds = canonicalize(
        pa.array(["If Émile ran 2.5 km in ten minutes, NASA counts miles"])
    ).kinds
    assert kinds.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        LITERAL,
    ]


def test_detects_leaks_and_ignores_near_misses(spark):
    cases = [
        (QUESTION, 1),
        (QUESTION.upper().replace(" ", "!!\n"), 1),
        (" ".join(QUESTION.split()[3:16]), 1),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "7.5", "km", "Li", "Zoë", "7.5", "km", "Li", "Zoë"
            ),
            1,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", 7, "km", "Li", "Omar", 2, "hours", "Eve", "Kim"
            ),
            None,
        ),
        (" ".join(QUESTION.split()[3:15]), None),
        (f"{LONG_TEXT} {QUESTION}", 1),
        ("Name the largest moon of Saturn.", 2),
        ("yes or no", None),
        (BENCHMARK_ITEMS[3][1], 4),
        (" ".join(map(str, range(500, 520))), None),
        (f"{INSTRUCTION} topic345", 100),
    ]
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for n, (text, _) in enumerate(cases)
    ]
    clean_rows = [(n, generate_text(rng, 200)) for n in range(100, 300)]
    results = find_leaks(
        with_conflicting_columns(documents(spark, rows + clean_rows + EDGE_CASE_ROWS)),
        benchmark(spark),
    ).collect()
    assert len(results) == len(rows + clean_rows + EDGE_CASE_ROWS)
    leaks = {row.doc_id: row for row in results if row.contaminated}
    assert {n: row.item_id for n, row in leaks.items()} == {
        n: item_id for n, (_, item_id) in enumerate(cases) if item_id
    }
    assert (leaks[0].changed_slots, leaks[3].changed_slots) == (0, 4)


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, QUESTION), (905, BENCHMARK_ITEMS[7][1]), *EDGE_CASE_ROWS]
        )
    )
    clean_df = drop_leaks(docs, benchmark(spark))
    assert clean_df.dtypes == docs.dtypes and values(clean_df, "doc_id") == values(
        documents(spark, EDGE_CASE_ROWS), "doc_id"
    )
    assert drop_leaks(docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS) + 2


def test_detects_number_heavy_questions_and_ignores_numeric_tables(spark):
    speed_template = "{} walks {} {unit} in {} hours and {} walks {} {unit} in {} hours. Who is faster?"
    purchase_template = "{} buys {} kg and {} buys {} kg. How much?"

    def format_range(start, count=12):
        return " ".join(map(str, range(start, start + count)))

    items = [
        speed_template.format("Anna", 3, 2, "Ben", 5, 4, unit="miles"),
        purchase_template.format("Anna", 3, "Ben", 5),
        f"Find the mean of {format_range(10)}",
        f"What is the larger sum of {format_range(10, 7)} and {format_range(20, 7)}",
    ]
    texts = [
        speed_template.format("Omar", 7, 6, "Li", 9, 8, unit="km"),
        purchase_template.format("Omar", 7, "Li", 9),
        f"Find the mean of {format_range(40)}",
        speed_template.format("Omar", 7, 7, "Omar", 7, 7, unit="hours"),
        format_range(500, 60),
        f"{format_range(60)} and {format_range(80)}",
    ]
    result_df = find_leaks(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, list(enumerate(items))),
    )
    leaks = {
        row.doc_id: (row.item_id, row.matched_windows)
        for row in result_df.filter("contaminated").collect()
    }
    assert leaks == {0: (0, 11), 1: (1, 4), 2: (2, 5)}
