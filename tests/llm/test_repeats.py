import os
import random
import tracemalloc
from itertools import groupby

import numpy as np
import pytest

from betaloom.llm.queries import repeat_report
from betaloom.llm.repeats import anchors
from betaloom.llm.repeats.induced_sort import build_suffix_array
from betaloom.llm.repeats.removal import remove_repeats
from betaloom.llm.repeats.spill import SpillQueue
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    sha256,
    write_corpus,
)


def reference_removal_masks(rows, length):
    """Yield each document's ID, its bytes, and a boolean mask of the bytes to remove."""
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removal_mask = np.zeros(len(data), bool)
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = True
        yield doc_id, np.frombuffer(data, np.uint8), removal_mask


def reference_repeat_report(rows):
    for doc_id, data, removal_mask in reference_removal_masks(rows, 50):
        yield doc_id, len(data), removal_mask.sum(), sum(
            key for key, _ in groupby(removal_mask)
        ), sha256(data[~removal_mask].tobytes())


def fibonacci_word(min_length):
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize("block", [3, 50, 10_000])
def test_suffix_and_lcp_arrays_match_naive_sort(block):
    rng = random.Random(block)
    texts = [
        b"",
        b"a",
        b"ba",
        b"aaaaaaaaa",
        b"mississippi",
        b"ab" * 90,
        bytes(range(256)),
        b"\xff\x00" * 9 + b"\xff",
    ]
    texts += [
        fibonacci_word(600),
        (generate_prose(1, 40) * 3).encode(),
        b"b" * 90 + b"a" + b"b" * 70 + b"c" + b"b" * 150 + b"c",
    ]
    texts += [
        bytes(rng.choices(b"abcdefg"[: rng.randint(2, 7)], k=rng.randint(2, 400)))
        for _ in range(12)
    ]
    for text in texts:
        blocks = list(build_suffix_array(np.frombuffer(text, np.uint8), 20, block))
        expected_starts = sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        expected_lcp = [
            min(len(os.path.commonprefix([text[a:], text[b:]])), 20)
            for a, b in zip([len(text), *expected_starts], expected_starts)
        ]
        assert [
            start for suffix_block in blocks for start in suffix_block.starts
        ] == expected_starts
        assert [
            length for suffix_block in blocks for length in suffix_block.common
        ] == expected_lcp


def test_peak_sort_memory_is_below_suffix_array_size():
    text = np.random.default_rng(0).integers(97, 101, 1_500_000, np.uint8)
    tracemalloc.start()
    count = sum(len(block.starts) for block in build_suffix_array(text, 50, 8192))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(text) and peak < 4 * len(text)


def test_long_runs_and_periodic_text_sort_in_few_blocks():
    text = (
        b"a" * 200_000
        + b"b"
        + b"xyz" * 50_000
        + b"pq" * 3000
        + generate_prose(1, 5000).encode()
    )
    blocks = list(build_suffix_array(np.frombuffer(text, np.uint8), 50, 1 << 15))
    prefixes = [text[start : start + 30] for block in blocks for start in block.starts]
    assert (
        len(blocks) < 1000
        and len(prefixes) == len(text)
        and prefixes == sorted(prefixes, reverse=True)
    )


def test_queue_preserves_order_after_spilling_to_disk():
    queue = SpillQueue(memory=3)
    for priority, items in [(2, [5, 6]), (1, [1, 2]), (2, [7]), (1, [3])]:
        queue.push(priority, np.array(items))
    queue.push_front(2, np.array([4]))
    assert queue.spilled > 0
    assert [
        item for priority in (1, 2) for run in queue.drain(priority, 2) for item in run
    ] == [1, 2, 3, 4, 5, 6, 7]
    queue.close()


@pytest.mark.parametrize("length", [8, 10, 21, 50])
def test_identical_windows_have_identical_anchors(length):
    data = (
        generate_prose(1, 50)
        + "a" * 99
        + generate_prose(2, 5)
        + generate_prose(1, 50)
        + "a" * 77
    ).encode()
    run_starts, hashes = anchors.choose_anchors(data, length)
    anchor_by_window = {}
    for start, anchor in enumerate(
        np.repeat(hashes, np.diff(run_starts, append=len(data) - length + 1))
    ):
        assert (
            anchor_by_window.setdefault(data[start : start + length], anchor) == anchor
        )


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    passage = generate_prose(10, 60)
    digits = "".join(map(str, range(100, 150)))
    texts = [
        f"{passage} {passage}",
        f"{generate_prose(11, 20)} {passage[:200]} {generate_prose(12, 9)} {passage[100:]}",
        f"<{digits[:50]}>{digits[60:109]}<",
        f"[{digits[:50]}]{digits[60:109]}[",
        "tiny",
        "tiny",
        "é" * 30 + "ä",
        "é" * 30 + "ö",
        "a" * 70,
        generate_prose(13, 9)[:30],
        generate_prose(13, 9)[30:60],
        generate_prose(13, 9),
        generate_prose(4, 60),
    ]
    rows = [
        *enumerate(texts),
        (-5, passage[50:150]),
        (2000, generate_prose(2, 60)),
        (2001, generate_prose(3, 30)),
        *make_edge_case_documents(),
    ]
    assert_rows(
        repeat_report(spark, write_corpus(tmp_path, rows)),
        reference_repeat_report(rows),
    )


def test_removes_every_repeat_regardless_of_which_task_has_the_original(
    spark, monkeypatch
):
    monkeypatch.setattr(anchors, "COMBINE_BYTES", 1)
    monkeypatch.setattr(anchors, "HASH_BYTES", 97)
    monkeypatch.setattr(anchors, "BUCKET_BYTES", 500)
    rows = [
        (
            i,
            " ".join(
                f"{generate_prose(100 * i + j, 5)} {generate_prose(i // 2, 20)}"
                for j in range(1, 4)
            ),
        )
        for i in range(8)
    ]
    deduplicated = remove_repeats(documents(spark, rows))
    expected = [
        (doc_id, data[~removal_mask].tobytes())
        for doc_id, data, removal_mask in reference_removal_masks(rows, 50)
    ]
    assert_rows(deduplicated.select("doc_id", "kept"), expected)


def test_removal_matches_reference_with_skewed_anchors_and_small_blocks(spark):
    rng = random.Random(0)
    rows = [
        (i, "the hot passage".join("".join(rng.choices("ab", k=9)) for _ in range(2)))
        for i in range(150)
    ]
    deduplicated = remove_repeats(
        documents(spark, rows), length=17, shard_bytes=4000, block=64
    )
    expected = [
        (doc_id, data[~removal_mask].tobytes())
        for doc_id, data, removal_mask in reference_removal_masks(rows, 17)
    ]
    assert_rows(deduplicated.select("doc_id", "kept"), expected)


def test_report_matches_reference_on_sample(spark, sample_dir):
    assert_rows(
        repeat_report(spark, sample_dir),
        reference_repeat_report(read_sample_documents(sample_dir)),
    )
