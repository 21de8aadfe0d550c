"""Run each operator with production settings on a directory of `documents`, `labels`, `pages` and `embeddings`.

For large outputs such as token ids, jobs return digests instead, which can be used to compare
runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, packing, pii, tokens, vector_search
from starloom.llm.byte_network import ByteNetwork
from starloom.llm.language_model import score_against_rest
from starloom.llm.quality_classifier import classify_quality, train_classifier
from starloom.llm.quality_rules import judge_quality
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.token_counts import length_histogram
from starloom.llm.url_filter import UrlRule, classify_urls, strip_html_tags
from starloom.llm.word_segmentation import count_words

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
QUERY_ID_STEP = 100
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the classifier on the labelled documents outside the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 2,048 tokens and add a checksum of each chunk's token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, tokens.resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    result = bpe.round_trip("text", tokens.resolve_tokenizer_path(BYTE_TOKENIZER))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        tokens.token_count(result["token_ids"]).alias("n_tokens"),
        F.sha2(result["token_ids"], 256).alias("ids_sha256"),
        F.sha2(result["decoded"], 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. Use the `held_out` rows for an unbiased accuracy estimate."""
    scored = classify_quality(
        read_table(spark, data_dir, "documents"), train_quality_network(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return packing.pack_chunks(
        build_checksummed_chunks(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span counts by base kind, a digest of those spans, and all spans as `kind:start:end`."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality rules."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document length histogram, with each length's quantile and the token total if truncated to it."""
    return length_histogram(
        read_table(spark, data_dir, "documents"),
        tokens.resolve_tokenizer_path(BYTE_TOKENIZER),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_against_rest(read_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Hostnames are segmented into words using a vocabulary built from the pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, count_words(pages, strip_html_tags("html")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest embeddings for every hundredth id and report the recall on held-out vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = vector_search.build_index(vectors)
    neighbours = vector_search.search(
        index, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )
    return neighbours.withColumn(
        "held_out_recall", F.lit(float(index.recall[index.probes_for() - 1]))
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
