"""Detect license notices using patience diff alignment.

A text span is aligned to a template using words that are unique in both as anchors. The longest increasing subsequence
of anchors is kept, and the process repeats within each gap, where more words become unique. Coverage is the fraction of
template words aligned, so matching tolerates comment markers, line breaks, substituted names and minor edits.
Documents are processed independently, so no shuffle is needed.

A match is seeded at each occurrence of a word that is unique in the template, and ends where gap penalties outweigh
further matches. The match that accounts for the most words wins, so a full license suppresses those it only mentions.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import slice_batches
from betaloom.llm.corpus import encode_utf8
from betaloom.llm.license_templates import TEMPLATES, LicenseTemplate

# Tokenize the "v" prefix of a version number as a separate word.
WORD_PATTERN = re.compile(r"v(?=[0-9])|[^\W_]+")

# Score per aligned word, relative to a gap penalty of 1 per skipped word in the text.
WORD_MATCH_SCORE = 4
SLICE_BYTES = 4 << 20

Pair = tuple[int, int]


class LicenseNotice(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Given pairs sorted by first value, find the longest subsequence increasing by second value (patience sorting)."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[str], template: Sequence[str], from_end: bool
) -> list[Pair]:
    """Return index pairs of words unique in both inputs, or else the rarest shared word's first or last occurrence."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_counts = {
        word: text_counts[word] + count
        for word, count in template_counts.items()
        if word in text_counts
    }
    positions = {
        word: j for j, word in enumerate(template) if shared_counts.get(word) == 2
    }
    if shared_counts and not positions:
        rarest = min(shared_counts, key=shared_counts.get)
        select_index = max if from_end else min
        return [
            tuple(
                select_index(i for i, word in enumerate(words) if word == rarest)
                for words in (text, template)
            )
        ]
    return longest_increasing_subsequence(
        [(i, positions[word]) for i, word in enumerate(text) if word in positions]
    )


def align_words(
    text: Sequence[str], template: Sequence[str], seeds: Sequence[Pair] = ()
) -> list[Pair]:
    """Return (text, template) index pairs of matching words, increasing in both indices and including ``seeds``."""
    aligned = list(seeds)
    gaps = [
        (a + 1, c, b + 1, d)
        for (a, b), (c, d) in pairwise([(-1, -1), *seeds, (len(text), len(template))])
    ]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        # Extend anchors over adjacent matching words, even if they are not unique.
        while 0 < j < j_end and i < i_end and text[i] == template[j]:
            aligned.append((i, j))
            i, j = i + 1, j + 1
        while (
            j < j_end < len(template)
            and i < i_end
            and text[i_end - 1] == template[j_end - 1]
        ):
            i_end, j_end = i_end - 1, j_end - 1
            aligned.append((i_end, j_end))
        is_leading = j == 0 and j_end < len(template)
        if (
            i < i_end
            and j < j_end
            and (anchors := _find_anchors(text[i:i_end], template[j:j_end], is_leading))
        ):
            anchors = [(i + a, j + b) for a, b in anchors]
            aligned += anchors
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in pairwise(
                    [(i - 1, j - 1), *anchors, (i_end, j_end)]
                )
            ]
    return sorted(aligned)


def find_best_local_alignment(pairs: Sequence[Pair]) -> Sequence[Pair]:
    """Return the contiguous slice of an alignment that maximizes match scores minus gap penalties."""
    start, score, best = 0, 0, (0, 0, 0)
    for pair_idx, (i, _) in enumerate(pairs):
        score -= i - pairs[pair_idx - 1][0] - 1 if pair_idx else 0
        if score < 0:
            start, score = pair_idx, 0
        score += WORD_MATCH_SCORE
        best = max(best, (score, pair_idx + 1, start))
    return pairs[best[2] : best[1]]


def _lowercase(text: str) -> str:
    # Dotted I (U+0130) is the only character that expands when lowercased, which would shift the offsets.
    return text.replace("İ", "I").lower()


class _TemplateMatcher:
    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.words = WORD_PATTERN.findall(_lowercase(template.text))
        self.key_words = frozenset(WORD_PATTERN.findall(_lowercase(template.key_words)))
        self.counts, self.needed = Counter(self.words), max(
            min_coverage * len(self.words) - 1e-9, 1
        )

    def may_match(self, num_words: int, text_vocabulary: frozenset[str]) -> bool:
        """Check whether a text shares enough words with the template to match. This prefilter has no false negatives."""
        if num_words < self.needed or not self.key_words <= text_vocabulary:
            return False
        return sum(self.counts[word] for word in text_vocabulary) >= self.needed

    def matches(
        self, words: list[str], text_counts: Counter
    ) -> Iterator[tuple[int, LicenseNotice]]:
        """Yield (score, notice) pairs with word offsets. The score is aligned words minus unaligned words on both sides."""
        seed_word = self._cue(text_counts)
        template_pos = self.words.index(seed_word)
        for text_pos in (i for i, word in enumerate(words) if word == seed_word):
            # Beyond these bounds, the gap penalty exceeds the maximum score of the template words on that side.
            low = max(text_pos - (WORD_MATCH_SCORE + 1) * template_pos, 0)
            high = text_pos + (WORD_MATCH_SCORE + 1) * (len(self.words) - template_pos)
            pairs = find_best_local_alignment(
                align_words(
                    words[low:high], self.words, [(text_pos - low, template_pos)]
                )
            )
            start = low + pairs[0][0]
            end = low + pairs[-1][0] + 1
            if len(pairs) >= self.needed and self.key_words.issubset(
                self.words[j] for _, j in pairs
            ):
                score = 3 * len(pairs) - len(self.words) - (end - start)
                yield score, LicenseNotice(
                    self.license, len(pairs) / len(self.words), start, end
                )

    def _cue(self, text_counts: Counter) -> str:
        """Choose a seed word expected once per template occurrence: a keyword, or a word with the most common frequency."""
        candidates = [
            word
            for word in self.counts
            if word in text_counts and (word in self.key_words or not self.key_words)
        ]
        ((num_copies, _),) = Counter(
            text_counts[word] / self.counts[word] for word in candidates
        ).most_common(1)
        return min(
            candidates,
            key=lambda word: (
                self.counts[word],
                text_counts[word] != num_copies,
                -len(word),
            ),
        )


def _find_notices(
    text: str, matchers: Sequence[_TemplateMatcher], vocabulary: frozenset[str]
) -> list[LicenseNotice]:
    text = _lowercase(text)
    words = WORD_PATTERN.findall(text)
    text_vocabulary = vocabulary.intersection(words)
    if not (
        candidates := [
            matcher
            for matcher in matchers
            if matcher.may_match(len(words), text_vocabulary)
        ]
    ):
        return []
    text_counts = Counter(words)
    matches = [
        match for matcher in candidates for match in matcher.matches(words, text_counts)
    ]
    notices = []
    covered_positions = set()
    spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    for _, notice in sorted(matches, key=lambda match: -match[0]):
        if covered_positions.isdisjoint(word_range := range(notice.start, notice.end)):
            covered_positions.update(word_range)
            notices.append(
                notice._replace(
                    start=spans[notice.start][0], end=spans[notice.end - 1][1]
                )
            )
    return sorted(notices, key=lambda notice: notice.start)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and the license ``notices`` found in its text, ordered by position.

    Each notice has a ``license``, a ``coverage``, and ``start`` and exclusive ``end`` offsets in code points. Overlaps
    are resolved in favor of the match that accounts for the most words, with ties broken by template order. Null text
    produces no notices, and long text is never truncated.
    """
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]
    vocabulary = frozenset().union(*(matcher.words for matcher in matchers))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            texts = (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            notices = [_find_notices(text, matchers, vocabulary) for text in texts]
            yield pa.record_batch([batch["doc_id"], notices], schema=schema)

    schema = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(NOTICE_TYPE)})
    encoded_docs = docs.select(
        docs["doc_id"].cast("bigint"), encode_utf8("text").alias("text")
    )
    return encoded_docs.mapInArrow(scan_batches, from_arrow_schema(schema))
