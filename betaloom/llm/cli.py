"""Run one corpus operator from a Parquet table into a new one."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from betaloom.errors import BetaloomError
from betaloom.filesystem import Location
from betaloom.llm import bpe
from betaloom.llm.collocations.mining import Rules, mine_collocations
from betaloom.llm.decontamination import drop_contaminated
from betaloom.llm.html_text import extract_main_text
from betaloom.llm.licenses import find_licenses
from betaloom.llm.near_duplicates import Similarity, drop_near_duplicates
from betaloom.llm.pii.detection import redact_personal_data
from betaloom.llm.pii.examples import generate_synthetic_examples
from betaloom.llm.pii.model import fit_span_model
from betaloom.llm.quality import drop_low_quality, plan_cascade
from betaloom.llm.repeats.removal import remove_repeats
from betaloom.llm.search.index import SearchIndex
from betaloom.llm.secret_scan import BlobScanLedger
from betaloom.llm.sharding import shuffle_into_shards, write_shards
from betaloom.llm.token_files.dataset import write_token_files
from betaloom.runtime import scratch_scope
from betaloom.session import build_session

log = logging.getLogger(__name__)


def extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn web pages into documents of their main text."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return drop_low_quality(docs, plan_cascade(docs))


def deduplicate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, Similarity(args.shingle_words))


def cut_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give the bytes that are left of each document without the passages of earlier ones."""
    return remove_repeats(docs, args.length)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that share no window of words with a benchmark."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window
    )


def redact_personal(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Put marks in the place of personal data."""
    examples = (
        docs.sparkSession.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(docs)
    )
    return redact_personal_data(
        docs, fit_span_model(examples), _get_length_column(docs)
    )


def redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Put marks in the place of secrets."""
    return BlobScanLedger(docs.sparkSession, args.ledger).redact(
        docs, _get_length_column(docs)
    )


def licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the licence notices of each document."""
    return find_licenses(docs, min_coverage=args.min_coverage)


def encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(docs, bpe.load_vocabulary(args.tokenizer))


def decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn token ids into texts."""
    return bpe.decode(encoded, bpe.load_vocabulary(args.tokenizer))


def shard(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Shuffle rows into shards of equal row counts, each in a subfolder."""
    return shuffle_into_shards(rows, args.shards, args.seed)


def collocations(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the strongest phrases of each language."""
    return mine_collocations(docs, Rules(args.top, args.min_count))


def index(docs: DataFrame, args: argparse.Namespace) -> None:
    """Store a search index, to search the same documents many times."""
    SearchIndex.build(docs, args.target)


def search(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Rank the documents of a table, or of a stored index, for each of some queries."""
    spark = docs.sparkSession
    is_stored = SearchIndex.is_at(Location(spark, args.source))
    searched = SearchIndex(spark, args.source) if is_stored else SearchIndex.build(docs)
    return searched.search(spark.read.parquet(args.queries), args.top)


def token_files(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the token ids as compact binary files, in the order of the documents' ids."""
    write_token_files(
        docs, Location(docs.sparkSession, args.target), args.tokenizer, args.end_id
    )


def _get_length_column(docs: DataFrame) -> str | None:
    return "n_chars" if "n_chars" in docs.columns else None


def _write_table(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m betaloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        apply: Callable, write: Callable | None = _write_table
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            apply.__name__.replace("_", "-"),
            help=apply.__doc__,
            description=apply.__doc__,
        )
        own.add_argument("source", help="the Parquet table to read")
        own.add_argument("target", help="the folder to write, which must not exist")
        own.set_defaults(apply=apply, write=write)
        return own

    command(extract)
    command(filter_quality)
    command(deduplicate).add_argument("--shingle-words", type=int, default=5)
    command(cut_repeats).add_argument(
        "--length", type=int, default=50, help="the shortest repeat, in bytes"
    )
    against_benchmark = command(decontaminate)
    against_benchmark.add_argument(
        "--benchmark", required=True, help="a Parquet table of item_id and text"
    )
    against_benchmark.add_argument(
        "--window", type=int, default=10, help="the shortest shared passage, in words"
    )
    command(redact_personal).add_argument(
        "--examples", help="a Parquet table of texts and their true spans to fit on"
    )
    command(redact_secrets).add_argument(
        "--ledger", help="the folder in which earlier scans are recorded"
    )
    command(licenses).add_argument("--min-coverage", type=float, default=0.8)
    phrases = command(collocations)
    phrases.add_argument(
        "--top", type=int, default=Rules().top, help="the phrases to list per language"
    )
    phrases.add_argument(
        "--min-count",
        type=int,
        default=Rules().min_count,
        help="how often a phrase must occur",
    )
    command(index, write=None)
    ranking = command(search)
    ranking.add_argument(
        "--queries", required=True, help="a Parquet table of item_id and text"
    )
    ranking.add_argument(
        "--top", type=int, default=50, help="the documents to list per query"
    )
    binary = command(token_files, write=None)
    binary.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    for coding in (command(encode), command(decode), binary):
        coding.add_argument(
            "--tokenizer",
            required=True,
            help="a byte-level BPE file of the tokenizers library",
        )
    sharding = command(shard, write_shards)
    sharding.add_argument("--shards", type=int, required=True)
    sharding.add_argument("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the target exists, or if a table or a column is missing."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        if Location(spark, args.target).exists():
            raise BetaloomError(f"{args.target} exists already")
        with scratch_scope(spark):
            rows = args.apply(spark.read.parquet(args.source), args)
            if args.write:
                args.write(rows, args.target)
    except (BetaloomError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
