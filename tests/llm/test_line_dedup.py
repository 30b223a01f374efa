import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace.llm.line_dedup import remove_aligned_blocks
from millrace.llm.patience import find_matching_blocks
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    document,
    documents,
    make_documents,
    edge_case_documents,
    random_text,
)

SEQUENCES = st.lists(st.integers(0, 6), max_size=14)

# Each case is (input documents in doc_id order, expected documents after deduplication). Each character encodes a line:
# an uppercase letter is 10 words, a digit is 50 words, a lowercase letter is 15 bytes, and a space is a blank line.
DEDUP_CASES = {
    "block in the middle": (["ABCD", "EBCF"], ["ABCD", "EF"]),
    "several sources": (["AB", "CD", "DEA"], ["AB", "CD", "E"]),
    "copy of a copy": (["AB", "ABC", "ABCD"], ["AB", "C", "D"]),
    "moved line is not aligned": (["ABC", "CAB"], ["ABC", "C"]),
    "one short line is chance": (["Aa", "aB"], ["Aa", "aB"]),
    "short lines add up": (
        ["a", "Bb", "Cc", "Dabc", "abcE"],
        ["a", "Bb", "Cc", "Dabc", "E"],
    ),
    "short line beside a block": (["AaBb", "AaCb"], ["AaBb", "Cb"]),
    "short copy": (["a", "a"], ["a", ""]),
    "blank lines": (["AB", "C A B D"], ["AB", "C D"]),
    "repeats within one document": (["ABA"], ["ABA"]),
    "stock line": ([f"{unique}A" for unique in "BCDEFGHIJKL"], ["BA", *"CDEFGHIJKL"]),
    "stock block of short lines": (
        [f"{unique}abc" for unique in "BCDEFGHIJKLM"],
        ["Babc", *"CDEFGHIJKLM"],
    ),
    "stock lines of two sources": (
        ["Y", "Z", *(f"Z{unique}Y" for unique in "BCDEFGHIJKLM")],
        [*"YZBCDEFGHIJKLM"],
    ),
    "line in ten texts": (
        [f"{unique}A" for unique in "BCDEFGHIJK"],
        ["BA", *"CDEFGHIJK"],
    ),
    "common passage": (
        [f"{unique}1" for unique in "BCDEFGHIJKLM"],
        ["B1", *"CDEFGHIJKLM"],
    ),
    "common passage of short lines": (
        [f"{unique}VWXYZ" for unique in "BCDEFGHIJKLM"],
        ["BVWXYZ", *"CDEFGHIJKLM"],
    ),
    "many copies": (["Aa"] * 500, ["Aa"] + [""] * 499),
}


def build_case_text(case, pattern):
    def build_line(symbol):
        return random_text(
            case + symbol, 50 if symbol.isdigit() else 10 * symbol.isalpha()
        )

    return "\n".join(
        (
            build_line(symbol).replace(" ", "")[:15]
            if symbol.islower()
            else build_line(symbol)
        )
        for symbol in pattern
    )


@given(SEQUENCES, SEQUENCES)
def test_finds_ordered_matching_blocks_iff_sequences_share_items(left, right):
    blocks = find_matching_blocks(left, right)
    assert all(left[a : a + n] == right[b : b + n] for a, b, n in blocks)
    assert all(
        a + n <= next_block.left and b + n <= next_block.right
        for (a, b, n), next_block in zip(blocks, blocks[1:])
    )
    assert bool(blocks) == bool(set(left) & set(right))


def test_alignment_prefers_unique_items_over_frequent_items():
    assert find_matching_blocks("x---Uy", "zU---w") == [(4, 1, 1)]
    assert find_matching_blocks("xAB-Cy", "zCAB-w") == [(1, 2, 3)]


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        (case, build_case_text(case, pattern))
        for case, (patterns, _) in DEDUP_CASES.items()
        for pattern in patterns
    ]
    rows = [
        document(doc_id, text, source=case) for doc_id, (case, text) in enumerate(texts)
    ]
    return (
        remove_aligned_blocks(documents(spark, rows[::-1])).orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("case", DEDUP_CASES)
def test_removes_duplicate_blocks_from_later_documents(results, case):
    expected = [
        (build_case_text(case, after), len(before) - len(after))
        for before, after in zip(*DEDUP_CASES[case])
    ]
    assert [
        (row.text, row.lines_removed) for row in results if row.source == case
    ] == expected


def test_preserves_edge_case_rows_and_fully_removes_long_duplicate_block(spark):
    rows = edge_case_documents()
    longest_text = max((row["text"] or "" for row in rows), key=len)
    duplicate_rows = (
        make_documents(
            ["own start\n" + longest_text.replace("\n", " \r\n") + "\nown end"],
            first=10_000,
        )
        * 2
    )
    result = remove_aligned_blocks(
        documents(spark, rows + duplicate_rows).withColumn(
            "lines_removed", lit("clash")
        )
    )
    deduplicated_rows = [
        {**row, "text": "own start\nown end"} for row in duplicate_rows
    ]
    removed_counts = [0] * len(rows) + [3000] * 2
    assert_rows(
        result,
        [
            (*row, count)
            for row, count in zip(
                collect_rows(documents(spark, rows + deduplicated_rows)), removed_counts
            )
        ],
    )


def test_removes_duplicate_passage_only_on_full_line_match(spark):
    passage = random_text("passage", 60)
    containing_line = (
        f"{random_text('before', 10)} {passage} {random_text('after', 10)}"
    )
    result = remove_aligned_blocks(
        documents(
            spark, make_documents([passage, containing_line, f"own start\n{passage}"])
        )
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        passage,
        containing_line,
        "own start",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_aligned_blocks(documents(spark, [])).collect() == []
