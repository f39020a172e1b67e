"""CLI for the corpus preparation jobs: ``python -m hazecast.llm <job> INPUT OUTPUT``. Reads and writes Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm import bpe
from hazecast.llm.conversation_repair import repair_conversations
from hazecast.llm.exact_copies import drop_exact_copies
from hazecast.llm.language_id import fit_language_classifier, identify_languages
from hazecast.llm.language_model import fit_language_model
from hazecast.llm.line_templates import drop_template_lines
from hazecast.llm.main_text import extract_main_text, fit_content_model
from hazecast.llm.packing import (
    build_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from hazecast.llm.passages import cut_repeated_passages
from hazecast.llm.prefix_trie import build_prefix_trie
from hazecast.llm.repetition import drop_repetitive
from hazecast.llm.sharding import write_shards
from hazecast.llm.simhash import drop_near_copies
from hazecast.llm.starter_pages import generate_synthetic_pages
from hazecast.llm.text_scores import score_texts
from hazecast.llm.vocabulary import Vocabulary
from hazecast.tuning import TUNING_CONF

CLEANING_STAGES = {
    "repetition": drop_repetitive,
    "copies": drop_exact_copies,
    "near-copies": drop_near_copies,
    "passages": cut_repeated_passages,
    "lines": drop_template_lines,
}


def extract(pages: DataFrame, options: argparse.Namespace) -> None:
    """Replace the html of web pages by the text of their articles."""
    spark = pages.sparkSession
    train_df = (
        spark.read.parquet(options.labelled)
        if options.labelled
        else generate_synthetic_pages(spark)
    )
    extract_main_text(pages, fit_content_model(train_df)).drop("html").write.parquet(
        options.output
    )


def clean(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove one kind of repeated text from documents."""
    CLEANING_STAGES[options.of](docs).write.parquet(options.output)


def score(docs: DataFrame, options: argparse.Namespace) -> None:
    """Score documents with a language model of other documents."""
    score_texts(
        docs, fit_language_model(docs.sparkSession.read.parquet(options.train))
    ).write.parquet(options.output)


def identify(docs: DataFrame, options: argparse.Namespace) -> None:
    """Identify the language of documents with a classifier learned from the lang column of other documents."""
    model = fit_language_classifier(docs.sparkSession.read.parquet(options.train))
    identify_languages(docs, model).write.parquet(options.output)


def repair(turns: DataFrame, options: argparse.Namespace) -> None:
    """Audit and repair the structure of conversations; writes the folders report and stretches."""
    for name, df in repair_conversations(turns)._asdict().items():
        df.write.parquet(f"{options.output}/{name}")


def prefixes(turns: DataFrame, options: argparse.Namespace) -> None:
    """Build the trie of the turns that conversations begin with; writes the folders nodes and endings."""
    for name, df in build_prefix_trie(turns)._asdict().items():
        df.write.parquet(f"{options.output}/{name}")


def pack(docs: DataFrame, options: argparse.Namespace) -> None:
    """Encode documents and pack their ids into sequences, padded with the end id."""
    chunks = split_into_chunks(
        bpe.encode(docs, Vocabulary(options.tokenizer)), options.window, options.end_id
    )
    build_sequences(
        assign_chunks_to_sequences(chunks, options.window),
        options.window,
        options.end_id,
    ).write.parquet(options.output)


def shard(rows: DataFrame, options: argparse.Namespace) -> None:
    """Shuffle rows into equal shards that all have the same mixture of sources."""
    write_shards(rows, options.output, options.shards, options.source, options.seed)


OPTIONS = {
    "input": {"help": "the Parquet table to read"},
    "output": {"help": "the folder to write, which must not exist yet"},
    "--labelled": {
        "help": "a table of html and main_text to learn from, in place of the starter pages"
    },
    "--of": {"required": True, "choices": CLEANING_STAGES, "help": "what to remove"},
    "--train": {"required": True, "help": "the documents to learn from"},
    "--tokenizer": {"required": True, "help": "a byte-pair vocabulary as a JSON file"},
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that closes a document",
    },
    "--window": {"type": int, "default": 2048, "help": "ids in a sequence"},
    "--shards": {"required": True, "type": int, "help": "the number of shards"},
    "--source": {"default": "source", "help": "the column that names a row's source"},
    "--seed": {"type": int, "default": 42, "help": "the seed of the shuffle"},
}

JOBS: dict[Callable[[DataFrame, argparse.Namespace], None], tuple[str, ...]] = {
    extract: ("--labelled",),
    clean: ("--of",),
    score: ("--train",),
    identify: ("--train",),
    repair: (),
    prefixes: (),
    pack: ("--tokenizer", "--end-id", "--window"),
    shard: ("--shards", "--source", "--seed"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hazecast.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in ("input", "output", *option_names):
            subparser.add_argument(name, **OPTIONS[name])
    options = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"hazecast.llm {options.job.__name__}")
        .config(map=TUNING_CONF)
        .getOrCreate()
    )
    options.job(spark.read.parquet(options.input), options)
