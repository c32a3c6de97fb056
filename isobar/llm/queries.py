"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.byte_pairs import decode_ids, encode_texts
from isobar.llm.collocations import collocations
from isobar.llm.conversation_tree import prefix_tree
from isobar.llm.language_id import identify_languages, train_languages
from isobar.llm.near_duplicates import near_duplicate_groups
from isobar.llm.nearest_neighbours import nearest_vectors
from isobar.llm.packing import pack_documents
from isobar.llm.quality_classifier import classify_quality
from isobar.llm.quality_rules import judge_quality
from isobar.llm.sentence_pieces import encode_pieces
from isobar.llm.sharding import shard_documents
from isobar.llm.token_files import read_token_files, write_token_files
from isobar.llm.tokens import tokenizer_definition, tokenizer_file
from isobar.llm.url_filters import ALLOW, BLOCK, judge_urls
from isobar.session import scratch_path
from isobar.sources.tables import read_table


def ngram_jaccard_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return near_duplicate_groups(read_table(spark, base, "documents"), words=4, at_least=(85, 100))


TOKENIZER, END_ID, SEQUENCE_TOKENS = "byte_bpe_50k.json", 2, 1024


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from all texts."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_definition(TOKENIZER), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_definition(TOKENIZER),
                          SEQUENCE_TOKENS, END_ID)


SHARDS, SHUFFLE_SEED = 8, 2024


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in a reproducible random order over eight shards of equal row counts."""
    placed = shard_documents(read_table(spark, base, "documents"), SHARDS, SHUFFLE_SEED)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every page's url with the list rule that decides it and the verdict."""
    return judge_urls(read_table(spark, base, "pages"), URL_RULES)


#: Nats for each word, word pair and ending; clean text scores about 0, text full of marks or capitals under -0.5.
LIKELIHOOD_THRESHOLD = -0.5


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts of every document and whether rules and likelihood ratio keep it."""
    return judge_quality(read_table(spark, base, "documents"), trusted_documents(read_table(spark, base, "labels")),
                         LIKELIHOOD_THRESHOLD)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out to measure accuracy on.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


PIECE_MODEL = "piece_bpe_32k.model"


def sentence_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, as count and checksum, and whether they decode to its text."""
    docs = read_table(spark, base, "documents")
    coded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return coded.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"),
                        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"), "restored")


def classified_documents(spark: SparkSession, base: str) -> DataFrame:
    """The quality classifier's score of every document and whether it is kept."""
    return classify_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur at least 100 times."""
    return collocations(read_table(spark, base, "documents"), least=100, top=2000)


def conversation_tree(spark: SparkSession, base: str) -> DataFrame:
    """The prefix tree of all conversations, each rebuilt on the opening turns of the first of its five."""
    return prefix_tree(read_table(spark, base, "conversations"), family=5, longest_head=8)


BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def byte_pair_ids(spark: SparkSession, base: str) -> DataFrame:
    """Byte-pair ids of every document, as count and hash, and the hash of the text they decode to."""
    ranks = tokenizer_file(BYTE_PAIR_RANKS)
    coded = decode_ids(encode_texts(read_table(spark, base, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
