"""Tests for line deduplication: which lines are duplicates and which document retains them."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from gridlens.llm.line_dedup import drop_shared_lines
from tests.llm.plain import make_documents_df
from tests.support import values

FOOTER = "é" + "x" * 39
CASE_FUNCTIONS = (str.lower, str.upper, str.title)


def test_keeps_shared_line_only_in_last_document(spark, either_size, bystanders):
    short_line = FOOTER[1:]
    rows = [
        (None, FOOTER, FOOTER, 1, 0),
        (0, None, None, 1, 0),
        (1, f"a\n{FOOTER}\n\n{short_line}\n{FOOTER}", f"a\n\n{short_line}", 5, 2),
        (2, f"\t é{short_line.upper()}\r\n{short_line}", short_line, 2, 1),
        *[(3, FOOTER, "", 1, 1)] * 2,
        (4, f"{FOOTER}\nb", "b", 2, 1),
        (4, f"c\n{FOOTER}", "c", 2, 1),
        (5, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}", 2, 0),
        (6, FOOTER.upper(), FOOTER.upper(), 1, 0),
        *((doc_id, short_line, short_line, 1, 0) for doc_id in range(7, 12)),
        (12, "", "", 1, 0),
    ]
    documents = make_documents_df(spark, rows).withColumns(
        bystanders | {"n_lines": F.lit("old")}
    )
    deduped_df = drop_shared_lines(documents)
    assert deduped_df.columns == [*documents.columns, "n_dropped"]
    assert values(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (doc_id, *expected) for doc_id, _, *expected in rows
    ]


def test_line_dedup_matches_reference(spark):
    rng = random.Random(0)
    lines = [
        pad + case_fn(f"{FOOTER}{n}")
        for n in range(40)
        for pad in ("", "\t")
        for case_fn in CASE_FUNCTIONS
    ]
    lines_by_doc = {
        n: rng.choices([*lines, "", "short"], k=rng.randint(1, 9)) for n in range(60)
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in lines_by_doc.items():
        for line in doc_lines:
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        ids = doc_ids_by_line[line.encode().strip().lower()]
        return len(line.strip()) < 40 or len(ids) < 5 or doc_id == max(ids)

    documents = make_documents_df(
        spark,
        {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in lines_by_doc.items()},
    )
    assert values(drop_shared_lines(documents), "doc_id", "text") == [
        (doc_id, "\n".join(line for line in doc_lines if should_keep(doc_id, line)))
        for doc_id, doc_lines in lines_by_doc.items()
    ]


def test_keeps_lines_below_document_frequency_threshold(spark):
    rows = [(doc_id % 4, f"{FOOTER}\n{FOOTER}") for doc_id in range(12)]
    assert (
        values(drop_shared_lines(make_documents_df(spark, rows)), "n_dropped")
        == [(0,)] * 12
    )


def test_handles_document_with_many_lines(spark):
    rows = [
        (0, f"{FOOTER}\nkeep\n" * 60_000),
        *((doc_id, FOOTER) for doc_id in range(1, 5)),
    ]
    result_df = drop_shared_lines(make_documents_df(spark, rows)).filter("doc_id = 0")
    assert values(result_df) == [(0, "keep\n" * 60_000, 120_001, 60_000)]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_shared_lines(make_documents_df(spark, []))) == []
