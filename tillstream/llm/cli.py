"""Prepare training text. Each command reads a Parquet table, or WARC archives, and writes a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tillstream.llm import bpe
from tillstream.llm.chat import format_conversations
from tillstream.llm.decontamination import Benchmark, drop_contaminated
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.line_dedup import remove_frequent_lines
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.queries import QUALITY_THRESHOLD, TOXICITY_THRESHOLD
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.llm.toxicity import fit_toxicity, score_toxicity
from tillstream.llm.warc import read_archives, write_archives
from tillstream.session import build_session, temporary_work
from tillstream.sources.folders import Folder
from tillstream.sources.parquet import read_parquet

Command = Callable[[SparkSession, Namespace], None]


def exact_dedup(spark: SparkSession, args: Namespace) -> None:
    """Of documents that are equal but for white space, keep the one with the smallest id."""
    drop_exact_duplicates(read_parquet(spark, args.input)).write.parquet(args.output)


def near_dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of close SimHash fingerprints."""
    docs = read_parquet(spark, args.input)
    kept = drop_near_duplicates(
        docs, shingle_words=args.shingle_words, max_distance=args.max_distance
    )
    kept.write.parquet(args.output)


def line_dedup(spark: SparkSession, args: Namespace) -> None:
    """Remove the lines that many documents have."""
    remove_frequent_lines(
        read_parquet(spark, args.input), min_documents=args.min_documents
    ).write.parquet(args.output)


def substring_dedup(spark: SparkSession, args: Namespace) -> None:
    """Remove the byte strings that an earlier document has. What is left of a cut character becomes U+FFFD."""
    cut = remove_repeated_substrings(
        read_parquet(spark, args.input), min_bytes=args.min_bytes
    )
    cut.withColumn("text", make_valid_utf8(col("kept").cast("string"))).drop(
        "kept"
    ).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that overlap no benchmark item."""
    benchmark = Benchmark(read_parquet(spark, args.benchmark))
    drop_contaminated(read_parquet(spark, args.input), benchmark).write.parquet(
        args.output
    )


def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Learn from labelled documents what good text is, and keep that."""
    docs = read_parquet(spark, args.input)
    model = fit_quality(docs, read_parquet(spark, args.labels))
    docs.filter(score_quality(model)["score"] >= args.good_from).write.parquet(
        args.output
    )


def filter_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Learn from word lists, patterns and any labels what toxic text is, and keep the rest."""
    docs = read_parquet(spark, args.input)
    model = fit_toxicity(
        docs, read_parquet(spark, args.labels) if args.labels else None
    )
    docs.filter(score_toxicity(model) < args.toxic_from).write.parquet(args.output)


def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Render, in ChatML, each logged conversation that does not begin a longer one."""
    format_conversations(read_parquet(spark, args.input)).write.parquet(args.output)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Turn documents into packed token ids."""
    bpe.encode(
        read_parquet(spark, args.input), bpe.Tokenizer.from_rank_file(args.ranks)
    ).write.parquet(args.output)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Turn packed token ids back into text."""
    texts = bpe.decode(
        read_parquet(spark, args.input), bpe.Tokenizer.from_rank_file(args.ranks)
    )
    texts.drop("token_ids").write.parquet(args.output)


def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages as .warc.gz files, storing a repeated payload once."""
    write_archives(read_parquet(spark, args.input), args.output, compress=True)


def read_warc(spark: SparkSession, args: Namespace) -> None:
    """Unpack plain or gzipped WARC archives into a table of records."""
    read_archives(spark, args.input, strict=not args.allow_damage).write.parquet(
        args.output
    )


def parse(arguments: Sequence[str] | None = None) -> Namespace:
    """The settings of a run, with its function as ``command``."""
    parser = ArgumentParser(prog="python -m tillstream.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.add_argument("--input", required=True)
        own.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        own.set_defaults(command=command)
        return own

    add(exact_dedup)
    near = add(near_dedup)
    near.add_argument("--shingle-words", type=int, default=4)
    near.add_argument("--max-distance", type=int, default=4, help="in bits")
    add(line_dedup).add_argument("--min-documents", type=int, default=10)
    add(substring_dedup).add_argument("--min-bytes", type=int, default=50)
    add(decontaminate).add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    good = add(filter_quality)
    good.add_argument(
        "--labels", required=True, help="a table of doc_id and quality (1 good, 0 bad)"
    )
    good.add_argument(
        "--good-from",
        type=float,
        default=QUALITY_THRESHOLD,
        help="the least score that stays",
    )
    toxic = add(filter_toxicity)
    toxic.add_argument("--labels", help="a table of doc_id and toxic (1 or 0)")
    toxic.add_argument(
        "--toxic-from",
        type=float,
        default=TOXICITY_THRESHOLD,
        help="the least score that goes",
    )
    add(format_chats)
    for command in (encode, decode):
        add(command).add_argument(
            "--ranks",
            required=True,
            help="a local file of Base64 tokens and their ranks",
        )
    add(write_warc)
    add(read_warc).add_argument(
        "--allow-damage", action="store_true", help="keep the records before a break"
    )
    return parser.parse_args(arguments)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and remove its intermediate results when it ends."""
    if Folder(spark, args.output).exists():
        raise FileExistsError(f"{args.output} already exists; choose a new path.")
    with temporary_work(spark):
        args.command(spark, args)


def main() -> None:
    """Run the command that the process was started with."""
    args = parse()
    run(build_session(f"tillstream.llm {args.command.__name__}"), args)
