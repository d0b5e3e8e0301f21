"""Synthetic training data for an unlabelled corpus: fake PII and hard negatives embedded in phrases from the corpus."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from betaloom.llm.pii.candidates import passes_luhn
from betaloom.llm.spans import let


class ValueFormat(NamedTuple):
    """Format masks and possible prefixes (``leads``) for a value, both ``|``-separated. Hard negatives have no kind.

    In a mask, ``#`` is any digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal digit, ``L`` a letter and ``C`` the
    Luhn check digit.
    """

    kind: str | None
    masks: str
    leads: str


_CARD_PREFIXES = "card|credit card number:|Visa|paid by debit|Karte|carte|tarjeta"
_PHONE_PREFIXES = "tel.|phone:|call me on|mobile|fax|Telefon|téléphone|teléfono"
_NON_PII_PREFIXES = (
    "order|invoice no.|tracking number|serial|SKU|part|ref.|ticket|build|id:|checksum"
)

VALUE_FORMATS = (
    ValueFormat(
        "email",
        "LLLL.LLL@LLLLLL.com|LLLLL##@LLLL.LLL.org|LLLLLL @ LLLLL.net",
        "||mail|contact",
    ),
    ValueFormat(
        "email",
        "LLLLL [at] LLLLLL [dot] com|LLL.LLLL(at)LLLLL.de|LLLL#{at}LLLLL{dot}org",
        "||write to|e-mail:",
    ),
    ValueFormat(
        "ip",
        "1##.##.1##.##|N#.1##.#.1##|N#[.]##[.]1##[.]#|1##.##.##[.]1##",
        "||host|login from",
    ),
    ValueFormat(
        "ip",
        "2HHH:HHH:HHHH::HH:HHHH|2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH|fe80::HHH:HHHH",
        "||server|IP",
    ),
    ValueFormat(
        "card",
        "4##############C|4### #### #### ###C|52##-####-####-###C|37## ###### ####C",
        f"|||{_CARD_PREFIXES}",
    ),
    ValueFormat(
        "card",
        "34############C|6011###########C|55#############C|4###.####.####.###C",
        f"|||{_CARD_PREFIXES}",
    ),
    # A mistyped card number still leaks most of the real one.
    ValueFormat(
        "card",
        "4###############|4### #### #### ####|51##############|4###-####-####-####",
        "|||card",
    ),
    ValueFormat(
        "phone",
        "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (N##) N##-####|1-N##-N##-####",
        f"||||{_PHONE_PREFIXES}",
    ),
    ValueFormat(
        "phone",
        "0N# #### ####|0N ## ## ## ##|(0N##) ######|0N##/#######|+1 N## N## ####",
        f"||||{_PHONE_PREFIXES}",
    ),
    ValueFormat("phone", "N##N######|N## N## ####", _PHONE_PREFIXES),
    ValueFormat("ssn", "N##-##-####|1##-##-####", "||SSN|social security number"),
    ValueFormat(
        "ssn", "N########|N## ## ####", "SSN:|social security no.|taxpayer number"
    ),
    ValueFormat(
        None,
        "1#########|1############|N########|N#########|978##########|9###############",
        "|||timestamp|total",
    ),
    ValueFormat(
        None,
        "1#################|8##############|7#############|20## 20## 20## 20##|N## ### ####",
        "",
    ),
    ValueFormat(
        None,
        "N##-N##-####|4###############|N##-##-####|N###-####-####-####|0N##-######",
        _NON_PII_PREFIXES,
    ),
    ValueFormat(
        None, "0N.1#.20##|0N/1#/20##|0N-1#-19##|0N.##|0N.##.##|0N-##", "||on|from"
    ),
    ValueFormat(None, "1#:N#:N#|0#:1#:N#|HH:HH:HH:HH:HH:H#", "||at|MAC"),
    ValueFormat(None, "#.#.9##.###|7##.N##.###.###|1#.#.4##.#", "||version|build"),
    ValueFormat(None, "LLLLLL @ N#.##|N# @ #.##|LLLL@#.#.#", "||sold"),
)


def _render_mask(mask: Column, seed: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "N": "23456789",
        "H": "0123456789abcdef",
        "L": "abcdefghijklmnopqrstuvwxyz",
    }

    def render_symbol(symbol: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(when(symbol == key, chars) for key, chars in alphabets.items()), symbol
        )
        return _random_choice(split(alphabet, ""), seed, index)

    def fill_check_digit(value: Column) -> Column:
        variants = transform(
            split(lit(alphabets["#"]), ""),
            lambda digit: replace(value, lit("C"), digit),
        )
        return when(value.endswith("C"), F.filter(variants, passes_luhn)[0]).otherwise(
            value
        )

    return let(
        array_join(transform(split(mask, ""), render_symbol), ""), fill_check_digit
    )


def _random_choice(options: Column, *seed: Column) -> Column:
    return get(options, pmod(F.hash(*seed), size(options)))


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, max_phrases: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows, each with a ``text`` and its ground-truth ``spans``.

    The context around each value is drawn from at most ``max_phrases`` short corpus phrases. The corpus may be empty.
    """
    corpus_phrases = docs.select(
        regexp_extract("text", r"\p{L}{1,30}+(?:[.,]? \p{L}{1,30}+){3}", 0).alias(
            "words"
        )
    )
    # Sample by smallest hash so the result does not depend on how the table is partitioned.
    sampled_phrases = (
        corpus_phrases.filter("words != ''")
        .orderBy(xxhash64("words"))
        .limit(max_phrases)
        .collect()
    )
    contexts = split(
        lit("|".join(["", *(row.words for row in sampled_phrases)])), r"\|"
    )
    formats = array(
        *(
            struct(*(lit(value).alias(name) for name, value in fmt._asdict().items()))
            for fmt in VALUE_FORMATS
        )
    )

    def choose(options: Column, salt: str) -> Column:
        return _random_choice(options, col("id"), lit(salt), lit(seed))

    prefix = nullif(choose(split("form.leads", r"\|"), "lead"), lit(""))
    parts = (
        docs.sparkSession.range(count)
        .withColumn("form", choose(formats, "form"))
        .select(
            "form.kind",
            concat_ws(" ", choose(contexts, "before"), prefix, lit("")).alias("before"),
            _render_mask(
                choose(split("form.masks", r"\|"), "mask"), F.hash("id", lit(seed))
            ).alias("value"),
            choose(contexts, "after").alias("after"),
        )
    )
    value_span = struct(
        "kind",
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = F.filter(array(value_span), lambda span: span.kind.isNotNull())
    return parts.select(
        concat("before", "value", lit(" "), "after").alias("text"), spans.alias("spans")
    )
