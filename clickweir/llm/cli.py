"""Prepare text for language-model training. Inputs are Parquet tables, and `output` is a folder that must be new."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm import quality, toxicity
from clickweir.llm.bpe import BytePairTokenizer
from clickweir.llm.capture_index import fetch_history, write_index
from clickweir.llm.chat_layouts import normalize_turns
from clickweir.llm.chat_template import format_conversations
from clickweir.llm.decontamination import LeakRule, remove_leaks
from clickweir.llm.exact_repeats import remove_exact_repeats
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.passages import PassageRule, remove_repeated_passages
from clickweir.llm.sharding import assign_shards, write_shards
from clickweir.llm.tasks import materialize
from clickweir.llm.warc import read_archives, write_archives

TABLE_COLUMNS = {
    "documents": "doc_id, text and any others",
    "labels": "doc_id, and toxic as 0 or 1",
    "trusted": "doc_id of documents that are known to be good",
    "benchmark": "item_id, text",
    "pages": "page_id, url, html",
    "chats": "conv_id, and a JSON record",
}


def drop_toxic(
    spark: SparkSession, args: Namespace, documents: DataFrame, labels: DataFrame
) -> None:
    """Write the documents that aren't abusive."""
    toxicity.ToxicityModel.fit(documents, labels).remove_toxic(
        documents, args.threshold
    ).write.parquet(args.output)


def drop_duplicates(spark: SparkSession, args: Namespace, documents: DataFrame) -> None:
    """Write one document of each group of near duplicates."""
    JaccardJoin(documents, args.similarity).representatives().write.parquet(args.output)


def drop_leaks(
    spark: SparkSession, args: Namespace, documents: DataFrame, benchmark: DataFrame
) -> None:
    """Write the documents that contain no benchmark item."""
    remove_leaks(documents, benchmark, LeakRule(args.containment)).write.parquet(
        args.output
    )


def cut_passages(spark: SparkSession, args: Namespace, documents: DataFrame) -> None:
    """Write the documents without the passages that nearly repeat an earlier one."""
    remove_repeated_passages(
        documents, PassageRule(args.min_words, args.similarity)
    ).write.parquet(args.output)


def cut_repeats(spark: SparkSession, args: Namespace, documents: DataFrame) -> None:
    """Write what is left of each text without the long strings that occur twice."""
    remove_exact_repeats(documents, args.min_bytes).write.parquet(args.output)


def rate(
    spark: SparkSession, args: Namespace, documents: DataFrame, trusted: DataFrame
) -> None:
    """Write each document's quality measures and verdict."""
    quality.rate_quality(documents, trusted, args.threshold).write.parquet(args.output)


def tokenize(spark: SparkSession, args: Namespace, documents: DataFrame) -> None:
    """Write each document's token ids."""
    ids = BytePairTokenizer(spark, args.vocabulary).encode("text")
    documents.select("doc_id", ids.alias("token_ids")).write.parquet(args.output)


def shard(spark: SparkSession, args: Namespace, documents: DataFrame) -> None:
    """Write the documents in shards of equal size, each of which holds documents with similar metadata."""
    write_shards(
        documents,
        assign_shards(documents, args.by, target_bytes=args.target_bytes),
        args.output,
    )


def format_chats(spark: SparkSession, args: Namespace, chats: DataFrame) -> None:
    """Write training texts with loss masks to output/formatted, and records of no known layout to output/unknown."""
    turns = materialize(normalize_turns(chats))
    format_conversations(turns.where("layout IS NOT NULL")).write.parquet(
        f"{args.output}/formatted"
    )
    turns.where("layout IS NULL").select(
        "conv_id", "fingerprint", "text"
    ).write.parquet(f"{args.output}/unknown")


def archive(spark: SparkSession, args: Namespace, pages: DataFrame) -> None:
    """Write WARC files to output/warc, their list to output/archives and their sorted captures to output/index."""
    archives = write_archives(pages, f"{args.output}/warc", time=args.time_column)
    archives.write.parquet(f"{args.output}/archives")
    write_index(
        materialize(read_archives(archives, with_payloads=False)),
        f"{args.output}/index",
    )


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Write the archived records of one URL, each with its payload."""
    fetch_history(spark, args.index, args.url).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m clickweir.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *tables: str, **defaults: float | str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, tables=tables)
        for table in tables:
            added.add_argument(table, help=f"table with {TABLE_COLUMNS[table]}")
        added.add_argument("output", help="new folder for the result")
        for name, value in defaults.items():
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        return added

    command(drop_toxic, "documents", "labels", threshold=toxicity.THRESHOLD)
    command(drop_duplicates, "documents", similarity=0.8)
    command(drop_leaks, "documents", "benchmark", containment=LeakRule.containment)
    command(
        cut_passages,
        "documents",
        min_words=PassageRule.min_words,
        similarity=PassageRule.similarity,
    )
    command(cut_repeats, "documents", min_bytes=400)
    command(rate, "documents", "trusted", threshold=quality.THRESHOLD)
    command(tokenize, "documents", vocabulary="byte_bpe_50k.json")
    command(shard, "documents", target_bytes=1 << 30).add_argument(
        "--by", nargs="+", required=True, metavar="COLUMN"
    )
    command(format_chats, "chats")
    command(archive, "pages").add_argument(
        "--time-column", help="the timestamp of each capture"
    )
    fetching = command(fetch)
    fetching.add_argument("--index", required=True, help="as written by archive")
    fetching.add_argument("--url", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("clickweir.llm").getOrCreate()
    args.run(
        spark,
        args,
        *(spark.read.parquet(getattr(args, table)) for table in args.tables),
    )
