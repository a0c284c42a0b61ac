"""Query entry points that each take (spark, data_dir) and apply one corpus operator to a full table."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import bpe
from reelkin.llm.chat import format_conversations
from reelkin.llm.exact_dedup import mark_exact_duplicates
from reelkin.llm.html_extraction import (
    extract_main_text,
    fit_page_model,
    label_by_markup,
)
from reelkin.llm.jaccard_join import JoinSettings, jaccard_components
from reelkin.llm.labels import is_held_out
from reelkin.llm.minhash_dedup import MinHashSettings, mark_near_duplicates
from reelkin.llm.packing import split_into_pieces, pack_pieces
from reelkin.llm.pretokens import read_ranks, resolve_tokenizer_file
from reelkin.llm.quality import score_quality
from reelkin.llm.tables import (
    entry_point,
    train_quality_model,
    read_table,
    train_toxicity_model,
)
from reelkin.llm.token_counts import count_tokens, zipf_log_probabilities
from reelkin.llm.top_k_search import build_index, quantize_embeddings, search
from reelkin.llm.toxicity import score_toxicity
from reelkin.sources.scratch import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
JACCARD_QUERY_SETTINGS = JoinSettings(width=4, percent=85)
MINHASH_QUERY_SETTINGS = MinHashSettings(width=4, percent=80)
QUERY_ID_STRIDE = 100


@entry_point
def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


@entry_point
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select("doc_id", is_held_out(), "score", "predicted", "strength")


@entry_point
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the byte-level vocabulary."""
    model = zipf_log_probabilities(read_ranks(resolve_tokenizer_file(RANKS_FILE)))
    return count_tokens(read_table(spark, data_dir, "documents"), model)


@entry_point
def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_file(RANKS_FILE))
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), ranks).selectExpr(
        "*",
        f"length(token_ids) DIV {bpe.TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
    )
    return bpe.decode(encoded_df, ranks).selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


@entry_point
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", is_held_out(), "score", "predicted")


@entry_point
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, fit_page_model(label_by_markup(pages)))
    return extracted_df.selectExpr("*", "bigint(length(text)) AS n_chars")


@entry_point
def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking pairs with 4-word shingle Jaccard similarity >= 85%."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), JACCARD_QUERY_SETTINGS
    ).drop("row_hash")


@entry_point
def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (4-word shingle Jaccard similarity >= 80%) and flag which documents are retained."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), MINHASH_QUERY_SETTINGS
    ).drop("row_hash")


@entry_point
def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every 100th id."""
    vectors = materialize(
        quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    return search(
        build_index(vectors), vectors.filter(f"vec_id % {QUERY_ID_STRIDE} = 0")
    )


@entry_point
def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, skipping those that are a prefix of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


@entry_point
def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences, returning each piece's position and token id checksum."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of `docs`, with `token_ids` replaced by the `ids_crc32` checksum."""
    pieces = split_into_pieces(docs, resolve_tokenizer_file(TOKENIZER_FILE))
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32")
    )
