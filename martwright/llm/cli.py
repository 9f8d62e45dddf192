"""Run one training-data operator from a Parquet table to a new one. A command's output can be the next one's input."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import filesystem, scratch
from martwright.llm import (
    approximation_files,
    chat_format,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    small_world,
    toxicity,
    toxicity_training,
    url_filter,
)
from martwright.llm.numbering import stored_order
from martwright.session import build_session

_CHAT_FORMATS = {
    "brackets": chat_format.INSTRUCTION_BRACKETS,
    "headers": chat_format.ROLE_HEADERS,
}


def drop_toxic(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that are not abusive."""
    model = toxicity.ToxicityModel()
    if args.labels:
        model = toxicity_training.fit(
            docs, docs.sparkSession.read.parquet(args.labels), model
        )
    return toxicity.drop_toxic(docs, model, args.threshold)


def judge_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each page by its URL and those of its aliases."""
    spark = pages.sparkSession
    rules = url_filter.read_rule_list(spark, args.block)
    if args.allow:
        rules = rules.union(
            url_filter.read_rule_list(spark, args.allow, url_filter.ALLOW)
        )
    return url_filter.classify_pages(
        pages, rules, spark.read.parquet(args.redirects) if args.redirects else None
    )


def scan_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the license statements of each document."""
    return license_scan.scan_licenses(docs)


def drop_common_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the lines that many documents share, and the documents that have no others."""
    return line_dedup.strip_boilerplate(docs, args.min_documents)


def drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.Likeness(args.shingle_words)
    )


def mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write the documents in training order, each as often as its source's weights ask for."""
    curriculum = mixing.Curriculum.by_name(dict(args.weights))
    return mixing.expand_to_training_order(
        mixing.schedule_documents(
            docs, curriculum, args.budget, args.max_epochs, seed=args.seed
        )
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write sequences of token ids, numbered along the order in which the documents are stored."""
    pieces = scratch.save(
        packing.tokenize_into_pieces(
            docs, args.tokenizer, args.capacity, args.end_id, stored_order()
        )
    )
    return packing.assemble_sequences(packing.place_in_order(pieces, args.capacity))


def format_chats(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Render conversations as text with the spans to train on."""
    return chat_format.format_conversations(turns, _CHAT_FORMATS[args.format])


def nearest(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's approximate nearest neighbours by cosine."""
    index = scratch.save(small_world.build_index(vectors))
    return small_world.find_nearest_neighbours(
        index, vectors.sparkSession.read.parquet(args.queries), args.k
    )


def top_products(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's exactly highest inner products, with components floored to whole parts of the scale."""
    whole = approximation_files.fixed_point(F.col("embedding"), args.scale)
    index = scratch.save(
        approximation_files.build_index(vectors.withColumn("embedding", whole))
    )
    queries = vectors.sparkSession.read.parquet(args.queries).withColumn(
        "embedding", whole
    )
    return approximation_files.top_k(index, queries, args.k)


def _source_curve(text: str) -> tuple[str, list[float]]:
    source, weights = text.rsplit("=", 1)
    return source, [float(weight) for weight in weights.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m martwright.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, columns: str) -> Callable:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("source", help=f"a Parquet table with {columns}")
        own.add_argument(
            "target", help="the folder for the result, which must not exist yet"
        )
        own.set_defaults(run=run)
        return own.add_argument

    option = command(drop_toxic, "doc_id and text")
    option(
        "--labels",
        help="a Parquet table of doc_id and toxic (0 or 1) to learn further terms from",
    )
    option(
        "--threshold",
        type=float,
        default=0.5,
        help="the score from which a document goes",
    )
    option = command(judge_urls, "page_id, url and html")
    option(
        "--block", required=True, help="text files with a host or host/path per line"
    )
    option("--allow", help="exceptions, in the same form")
    option("--redirects", help="a Parquet table of url and target")
    command(scan_licenses, "doc_id and text")
    command(drop_common_lines, "doc_id and text")(
        "--min-documents", type=int, default=10
    )
    command(drop_near_duplicates, "doc_id and text")(
        "--shingle-words", type=int, default=5
    )
    option = command(mix, "doc_id, text and source")
    option(
        "weights",
        nargs="+",
        type=_source_curve,
        help="SOURCE=FIRST,...,LAST; other sources are left out",
    )
    option(
        "--budget",
        type=float,
        default=1.0,
        help="the size of the mix as a multiple of the corpus",
    )
    option(
        "--max-epochs",
        type=float,
        default=1.0,
        help="how often a source may be gone through",
    )
    option("--seed", type=int, default=0)
    option = command(pack, "doc_id and text")
    option("--tokenizer", required=True, help="a file of the tokenizers library")
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--capacity", type=int, default=4096, help="the tokens in a sequence")
    command(format_chats, "conv_id, turn, role and text")(
        "--format", choices=_CHAT_FORMATS, default="brackets"
    )
    for search in (nearest, top_products):
        option = command(search, "vec_id and embedding")
        option("--queries", required=True, help="a Parquet table of the same form")
        option("-k", type=int, default=10, help="the results per query")
        if search is top_products:
            option("--scale", type=float, default=64)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. It overwrites nothing and leaves no scratch files."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if filesystem.exists(spark, args.target):
        parser.error(f"{args.target} exists already")
    with scratch.job(spark):
        args.run(spark.read.parquet(args.source), args).write.parquet(args.target)
