"""CLI for running the corpus operators as Parquet-to-Parquet jobs. Output is never overwritten."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rackpulse.commands import Program, option, path
from rackpulse.llm import bpe, url_filter
from rackpulse.llm.chat import format_conversations
from rackpulse.llm.exact_dedup import DigestIndex
from rackpulse.llm.fixity import audit_records
from rackpulse.llm.language_id import LanguageIdentifier
from rackpulse.llm.minhash import SimilarityConfig
from rackpulse.llm.mixing import mix, named_weights
from rackpulse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rackpulse.llm.sharding import assign_shards, write_shards
from rackpulse.llm.tables import prepare_for_python_udfs
from rackpulse.llm.vector_search import VectorIndex
from rackpulse.llm.warc import read_archives, record_digests, scan_archives

PROGRAM = Program("rackpulse.llm", "Preparing text corpora on Spark.")
command = PROGRAM.command


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


DOCUMENTS = path(
    "--input", "table of doc_id and text, and of lang or source where they matter"
)
VECTORS = path("--input", "table of vec_id and embedding")
OUTPUT = path("--output", "new folder to write to")
DIGEST_INDEX = path("--index", "folder of the digest index")
BUCKETS = option("--buckets", "number of buckets of a new index", type=int)
RANKS = option(
    "--ranks", f"vocabulary file (default {bpe.RANKS_FILE} in TOKENIZER_DIR)"
)
SEED = option("--seed", "another seed gives another draw", type=int, default=0)
VERDICTS = option(
    "--verdicts", "write a verdict per row, not the rows kept", action="store_true"
)


def _get_provided_options(args: Namespace, *names: str) -> dict[str, object]:
    """Return only the options that were set, so the rest fall back to the operator's defaults."""
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


@command(
    DOCUMENTS,
    OUTPUT,
    option("--sample-size", "most texts to learn from", type=int),
    SEED,
)
def train_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identification model on labelled documents and save it."""
    documents_df = prepare_for_python_udfs(spark.read.parquet(args.input))
    identifier = LanguageIdentifier.train(
        documents_df, **_get_provided_options(args, "sample_size", "seed")
    )
    identifier.save(spark, args.output)


@command(DOCUMENTS, path("--model", "output of train-languages"), OUTPUT, VERDICTS)
def keep_known_languages(spark: SparkSession, args: Namespace) -> None:
    """Filter out documents that are not in one of the model's languages."""
    identifier = LanguageIdentifier.load(spark, args.model)
    transform = identifier.identify if args.verdicts else identifier.keep_accepted
    transform(prepare_for_python_udfs(spark.read.parquet(args.input))).write.parquet(
        args.output
    )


@command(
    DOCUMENTS,
    DIGEST_INDEX,
    option("--batch", "name of this input; repeat it to resume", required=True),
    OUTPUT,
    BUCKETS,
    VERDICTS,
)
def drop_exact_copies(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents within the batch and against the index, and index the new texts."""
    index = DigestIndex(spark, args.index, args.buckets)
    transform = index.admit if args.verdicts else index.deduplicate
    transform(spark.read.parquet(args.input), args.batch).write.parquet(args.output)


@command(DIGEST_INDEX, OUTPUT, BUCKETS)
def compact_digests(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a digest index, with one file per bucket."""
    DigestIndex.existing(spark, args.index).compact_to(args.output, args.buckets)


@command(
    DOCUMENTS,
    OUTPUT,
    option("--shingle-words", "words per shingle", type=int),
    option("--percent", "least Jaccard similarity of a link", type=int),
    VERDICTS,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    config = SimilarityConfig(**_get_provided_options(args, "shingle_words", "percent"))
    transform = find_near_duplicates if args.verdicts else drop_near_duplicates
    transform(
        prepare_for_python_udfs(spark.read.parquet(args.input)), config
    ).write.parquet(args.output)


@command(
    path("--input", "table of url and a boolean, blocked"),
    OUTPUT,
    option(
        "--min-support",
        "least share of the blocked examples that a rule covers",
        type=float,
    ),
    option(
        "--min-confidence",
        "least share of a rule's examples that are blocked",
        type=float,
    ),
)
def mine_url_rules(spark: SparkSession, args: Namespace) -> None:
    """Mine URL token combinations that predict blocking and save them as a reviewable table."""
    thresholds = _get_provided_options(args, "min_support", "min_confidence")
    rules = url_filter.mine_rules(spark.read.parquet(args.input), **thresholds)
    url_filter.save_rules(spark, rules, args.output)


@command(
    path("--input", "table with a url"),
    OUTPUT,
    option("--rules", "output of mine-url-rules", metavar="PATH"),
    option("--block", "sites to block", nargs="+", default=[], metavar="HOST/PATH"),
    option("--allow", "sites to allow", nargs="+", default=[], metavar="HOST/PATH"),
)
def judge_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each URL by the longest matching site rule, falling back to mined rules."""
    site_rules = [
        url_filter.SiteRule.parse(url_filter.BLOCK, site) for site in args.block
    ]
    site_rules += [
        url_filter.SiteRule.parse(url_filter.ALLOW, site) for site in args.allow
    ]
    mined_rules = url_filter.load_rules(spark, args.rules) if args.rules else []
    url_filter.judge_urls(
        spark.read.parquet(args.input), site_rules, mined_rules
    ).write.parquet(args.output)


@command(
    DOCUMENTS,
    OUTPUT,
    option("--weights", "as SOURCE=WEIGHT", nargs="+", required=True, type=assignment),
    option(
        "--others", "weight of each source that is not listed", type=float, default=0.0
    ),
    option(
        "--budget",
        "words in the mixture (default: as many as in the input)",
        type=float,
    ),
    option("--max-epochs", "most times that a document is taken", type=int),
    SEED,
)
def mix_sources(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents to match the given source weights."""
    weights = named_weights(
        {source: float(weight) for source, weight in args.weights}, args.others
    )
    settings = _get_provided_options(args, "budget", "max_epochs", "seed")
    mix(spark.read.parquet(args.input), weights, **settings).write.parquet(args.output)


@command(
    path("--input", "any table"),
    OUTPUT,
    option("--shards", "number of shards", type=int, required=True),
    SEED,
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle a table deterministically and write one directory per shard."""
    write_shards(
        assign_shards(spark.read.parquet(args.input), args.shards, args.seed),
        args.output,
    )


@command(path("--input", "table of conv_id, turn, role and text"), OUTPUT)
def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Render conversations in ChatML, dropping any that are a prefix of a longer one."""
    format_conversations(spark.read.parquet(args.input)).write.parquet(args.output)


@command(DOCUMENTS, OUTPUT, RANKS, option("--results", "columns to add", nargs="+"))
def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Add each document's token ids and offsets, or the requested tokenizer output columns."""
    documents_df = prepare_for_python_udfs(spark.read.parquet(args.input))
    encoded_df = bpe.encode(
        documents_df,
        bpe.load_tokenizer(args.ranks),
        **_get_provided_options(args, "results"),
    )
    encoded_df.write.parquet(args.output)


@command(path("--input", "table with token_ids"), OUTPUT, RANKS)
def detokenize(spark: SparkSession, args: Namespace) -> None:
    """Add the bytes and text decoded from each row's token ids."""
    tokens_df = prepare_for_python_udfs(spark.read.parquet(args.input))
    bpe.decode(tokens_df, bpe.load_tokenizer(args.ranks)).write.parquet(args.output)


@command(
    VECTORS,
    OUTPUT,
    option("--confidence", "least chance to find a neighbour", type=float),
)
def index_vectors(spark: SparkSession, args: Namespace) -> None:
    """Build and save an index for inner product search."""
    index = VectorIndex.build(
        spark.read.parquet(args.input), **_get_provided_options(args, "confidence")
    )
    index.save(args.output)


@command(
    VECTORS,
    path("--index", "output of index-vectors"),
    OUTPUT,
    option("--neighbours", "matches per query", type=int, default=20),
)
def search_vectors(spark: SparkSession, args: Namespace) -> None:
    """Search a saved index for each input vector's top matches by inner product."""
    index = VectorIndex.load(spark, args.index)
    index.search(spark.read.parquet(args.input), args.neighbours).write.parquet(
        args.output
    )


@command(
    option("--replicas", "as NAME=FOLDER", nargs="+", required=True, type=assignment),
    OUTPUT,
    option(
        "--whole-files", "for storage that only Spark can reach", action="store_true"
    ),
)
def audit_archives(spark: SparkSession, args: Namespace) -> None:
    """Write the digests of all WARC records and report mismatches between replicas."""
    replica_paths = dict(args.replicas)
    if args.whole_files:
        records_df = record_digests(read_archives(spark, replica_paths))
    else:
        records_df = scan_archives(spark, replica_paths)
    records_df.write.parquet(f"{args.output}/records")
    findings_df = audit_records(
        spark.read.parquet(f"{args.output}/records"), list(replica_paths)
    )
    findings_df.write.parquet(f"{args.output}/findings")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, returning 1 if a path or setting is invalid."""
    return PROGRAM.run(PROGRAM.parser.parse_args(argv))
