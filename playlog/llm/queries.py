"""Predefined queries, each applying one operator to the ``documents`` or ``embeddings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from playlog.llm.byte_bpe import BytePairCodec, encode_documents
from playlog.llm.language_id import detect_language, train_language_model
from playlog.llm.multi_index_hashing import build_multi_index
from playlog.llm.near_dedup import cluster_near_duplicates
from playlog.llm.nn_descent import cluster_near_duplicate_vectors
from playlog.llm.pseudo_likelihood import score_documents, train_masked_model
from playlog.llm.retrieval_packing import pack_documents
from playlog.llm.suffix_dedup import remove_duplicate_spans
from playlog.llm.token_files import read_token_files, write_token_files
from playlog.llm.tokenizer import resolve_tokenizer_path
from playlog.operators.columns import select_with_aliases
from playlog.sources.scratch import new_scratch_path
from playlog.sources.tables import table_path

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
QUERY_ID_STRIDE = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document by pseudo-likelihood."""
    documents = read_documents(spark, data_dir)
    return score_documents(documents, train_masked_model(documents))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50, excluding self-matches."""
    embeddings = read_embeddings(spark, data_dir)
    return build_multi_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes that repeat earlier text; return per-document stats and a hash of what remains."""
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return select_with_aliases(
        remove_duplicate_spans(read_documents(spark, data_dir)),
        "doc_id",
        n_bytes=octet_length("kept") + n_removed,
        n_removed=n_removed,
        n_spans=size("removed").cast("bigint"),
        kept_sha256=sha2("kept", 256),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = train_language_model(documents.filter(~held_out))
    predictions = select_with_aliases(
        documents,
        "doc_id",
        held_out=held_out,
        found=detect_language(spark, "text", model),
    )
    return select_with_aliases(
        predictions,
        "doc_id",
        "held_out",
        lang_pred=col("found.lang"),
        score=col("found.score"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, returning hashes of the token ids and the decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return select_with_aliases(
        encode_documents(read_documents(spark, data_dir), codec, with_decoded=True),
        "doc_id",
        n_tokens=size("ids").cast("bigint"),
        ids_sha256=sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of related text."""
    return packing_layout(read_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at a cosine threshold of 0.98."""
    return cluster_near_duplicate_vectors(read_embeddings(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the scratch directory, then read them back and summarize each one."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return select_with_aliases(
        read_token_files(spark, output_path),
        "doc_id",
        "start",
        "n_tokens",
        ids_crc32=crc32("ids"),
    )
