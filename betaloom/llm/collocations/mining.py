"""Find the top-scoring collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times among ``n`` words, and splits into parts that occur ``l`` and ``r`` times, scores the
minimum of ``1000 a n / (l r)`` over its split points. Since ``a <= r``, the count ``l`` of any prefix gives an upper
bound of ``1000 n / l``. The first word gives the tightest such bound, which holds for every phrase starting with it.

The frontier therefore starts with the frequent words, rarest first. Each iteration (a wave) takes the words with the
highest bounds and extends them one word at a time while the phrases remain frequent. Both counts at an extended
phrase's last split point are known, which tightens its bound. The candidates with the highest bounds are scored
exactly, and those not subsumed by a longer phrase are merged into the top N. The Nth score is the cutoff: words and
phrases with a lower bound are pruned, while potential ties are kept. The search ends when none remain, usually before
expanding the most common words, which start most of the occurrences.
"""

import logging
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    substring_index,
    zeroifnull,
)

from betaloom.llm.collocations.counting import (
    count_extensions,
    count_phrases,
    count_words,
    materialize_blocks,
)
from betaloom.llm.collocations.sieve import build_bloom_filter
from betaloom.llm.corpus import null_to_empty
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import (
    materialize_with_cleanup,
    materialize,
    session_setting,
    create_local_df,
)

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"

# The first wave's budget of word occurrences, as a multiple of the minimum needed to fill the top N. The budget is
# multiplied by the growth factor after each wave, so the number of waves is logarithmic in the corpus size.
FIRST_WAVE = 16
WAVE_GROWTH_FACTOR = 8

# The number of candidates in a wave's first scoring round, as a multiple of N, and its growth factor per round.
INITIAL_QUOTA = 1.25
QUOTA_GROWTH_FACTOR = 2

_SCORE_SQL = "(1000 * CAST(a AS DECIMAL(19)) * n) DIV (CAST(l AS DECIMAL(19)) * r)"
_RESULT_SCHEMA = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
_LIMIT_PUSHDOWN_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class Rules(NamedTuple):
    """The number of phrases to return per language, their minimum frequency, and their maximum length in words."""

    top: int = 2000
    min_count: int = 100
    max_words: int = 5


def mine_collocations(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the top phrases per ``lang``: rank, phrase, count a, counts l and r at the weakest split, n and score.

    Only ``lang`` and ``text`` are read. A-Z are lowercased, words are split on spaces and tabs, and phrases never span
    a line break or any of ``.,;:!?``. A phrase is excluded if a longer one of at most ``max_words`` words covers all
    its occurrences. Ties are broken by count and then by UTF-8 order. If several splits share the lowest score, the
    first is reported.

    A null language becomes ``und``. Null or empty text contributes no words, long texts are not truncated, and
    duplicate rows are each counted. Empty input and languages with no frequent phrases produce no rows.
    """
    lang = coalesce(docs["lang"].cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        make_valid_utf8(lang).alias("lang"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _search_top_phrases(texts, rules)
    )


def _search_top_phrases(texts: DataFrame, rules: Rules) -> DataFrame:
    top_phrases = create_local_df(texts.sparkSession, [], _RESULT_SCHEMA)
    word_counts = materialize(count_words(texts), compact=True)
    lang_totals = materialize(word_counts.groupBy("lang").agg(F.sum("a").alias("n")))
    frequent_words = word_counts.filter(col("a") >= rules.min_count)
    frontier, frontier_size = _materialize_and_count(
        _build_frontier(frequent_words, lang_totals)
    )
    if not frontier_size:
        return top_phrases
    blocks = materialize_blocks(
        texts, build_bloom_filter(frequent_words, frontier_size)
    )
    budget = FIRST_WAVE * rules.top * rules.min_count
    while frontier_size:
        unscored = _grow(
            frontier.filter(col("ahead") < budget), blocks, frequent_words, rules
        )
        quota = INITIAL_QUOTA * rules.top
        while True:
            candidates, count = _materialize_top_n(
                _prune_by_upper_bound(unscored, top_phrases, rules),
                [desc("bound"), "phrase"],
                math.ceil(quota),
            )
            if count:
                scored = _scored(
                    candidates.select("lang", "phrase"),
                    count,
                    blocks,
                    frequent_words,
                    lang_totals,
                    rules,
                )
                combined = scored.unionByName(top_phrases.drop("rank"))
                ranked, _ = _materialize_top_n(
                    combined, [desc("score"), desc("a"), "phrase"], rules.top
                )
                top_phrases = ranked.withColumn(
                    "rank", col("place").cast("bigint")
                ).select(*top_phrases.columns)
            if count < quota:
                break
            unscored = unscored.join(candidates, ["lang", "phrase"], "left_anti")
            quota = quota * QUOTA_GROWTH_FACTOR
        frontier, frontier_size = _materialize_and_count(
            _prune_by_upper_bound(
                frontier.filter(col("ahead") >= budget), top_phrases, rules
            )
        )
        budget *= WAVE_GROWTH_FACTOR
        log.info("After a wave, %d words are still open", frontier_size)
    return top_phrases


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized = materialize(
        rows.observe(observation := Observation(), F.count("*").alias("rows")),
        compact=True,
    )
    return materialized, observation.get["rows"]


def _materialize_top_n(
    rows: DataFrame, order_by: list[Column | str], count: int
) -> tuple[DataFrame, int]:
    """Materialize the top ``count`` rows per language and return them with the total row count."""
    # Raise the window group limit threshold so each task applies the limit before the shuffle, even for large limits.
    with session_setting(
        rows.sparkSession, _LIMIT_PUSHDOWN_SETTING, str(max(count, 1000))
    ):
        return _materialize_and_count(
            first_n_per_group(rows, ["lang"], order_by, count)
        )


def _prune_by_upper_bound(
    candidates: DataFrame, top_phrases: DataFrame, rules: Rules
) -> DataFrame:
    """Drop words or phrases whose ``bound`` is below their language's Nth score, once its top N is full."""
    cutoffs = top_phrases.filter(col("rank") == rules.top).select(
        "lang", col("score").alias("cutoff")
    )
    return (
        candidates.join(cutoffs, "lang", "left")
        .filter("cutoff IS NULL OR bound >= cutoff")
        .drop("cutoff")
    )


def _build_frontier(words: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each word's upper ``bound`` and the cumulative count of rarer words in its language (``ahead``)."""
    # The window partitions stay small: a language with n words has fewer than sqrt(2n) distinct counts.
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("a")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds_by_count = (
        words.groupBy("lang", "a")
        .agg(F.sum("a").alias("occurrences"))
        .withColumn("ahead", zeroifnull(F.sum("occurrences").over(preceding_window)))
        .join(sizes, "lang")
        .selectExpr(
            "lang", "a", "n", "ahead", "(1000 * CAST(n AS DECIMAL(19))) DIV a AS bound"
        )
    )
    return words.join(materialize(bounds_by_count), ["lang", "a"])


def _grow(
    wave: DataFrame, blocks: DataFrame, words: DataFrame, rules: Rules
) -> DataFrame:
    """Materialize all frequent phrases that start with a word in ``wave``, each with its upper ``bound``."""
    levels = [wave.selectExpr("lang", "phrase", "a", "bigint(NULL) AS l", "n", "bound")]
    counts = [wave.count()]
    while counts[-1] and len(levels) < rules.max_words:
        extensions = count_extensions(
            blocks,
            build_bloom_filter(reduce(DataFrame.union, levels), sum(counts)),
            len(levels) + 1,
        )
        frequent = extensions.filter(col("a") >= rules.min_count)
        frequent = frequent.withColumn(
            "prefix", substring_index("phrase", " ", len(levels))
        )
        prefixes = levels[-1].selectExpr(
            "lang", "phrase AS prefix", "a AS l", "n", "bound"
        )
        level, count = _materialize_and_count(
            frequent.join(prefixes, ["lang", "prefix"]).select(*levels[0].columns)
        )
        levels = [*levels, level]
        counts = [*counts, count]
    phrases = reduce(DataFrame.union, levels).filter("l IS NOT NULL")
    last_splits = phrases.withColumn("tail", substring_index("phrase", " ", -1))
    last_splits = last_splits.join(words.toDF("lang", "tail", "r"), ["lang", "tail"])
    return materialize(
        last_splits.selectExpr("lang", "phrase", f"least(bound, {_SCORE_SQL}) AS bound")
    )


def _scored(
    grown: DataFrame,
    count: int,
    blocks: DataFrame,
    words: DataFrame,
    sizes: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Score each candidate at its lowest-scoring split, dropping those subsumed by a longer phrase.

    Counting all prefixes and suffixes takes one additional scan of the blocks.
    """
    grown = grown.withColumn("length", size(split("phrase", " ")))
    # A phrase only matches if all its prefixes are in the Bloom filter, so insert every n-gram of each candidate.
    ngrams = (
        grown.selectExpr("*", "explode(sequence(1, length)) AS from_end")
        .selectExpr("*", "explode(sequence(1, from_end)) AS kept")
        .selectExpr(
            "lang",
            "substring_index(substring_index(phrase, ' ', -from_end), ' ', kept) AS phrase",
        )
    )
    bloom_filter = build_bloom_filter(ngrams, count * rules.max_words**2)
    phrase_counts = materialize(
        count_phrases(blocks, bloom_filter, rules.max_words), compact=True
    )
    ngram_counts = phrase_counts.drop("absorbed").unionByName(words)

    splits = (
        grown.join(phrase_counts, ["lang", "phrase"])
        .filter(~col("absorbed") | (col("length") == rules.max_words))
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .withColumn("head", expr("substring_index(phrase, ' ', cut)"))
        .withColumn("tail", expr("substring_index(phrase, ' ', cut - length)"))
        .join(ngram_counts.toDF("lang", "head", "l").hint("merge"), ["lang", "head"])
        .join(ngram_counts.toDF("lang", "tail", "r").hint("merge"), ["lang", "tail"])
        .join(sizes, "lang")
        .selectExpr("*", f"{_SCORE_SQL} AS score")
    )
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(struct("score", "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
