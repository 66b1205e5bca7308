"""Jobs that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from arrears.llm.chat import rotate_perspectives, with_token_masks
from arrears.llm.embedding_dedup import cosine_components
from arrears.llm.exact_dedup import find_exact_duplicates
from arrears.llm.html_extraction import fit_block_classifier
from arrears.llm.language_id import fit_language_model
from arrears.llm.lexical_search import rank_documents
from arrears.llm.lexicon_training import LexiconTrainingConfig, fit_lexicon
from arrears.llm.mixing import Mixture, mix_sources
from arrears.llm.near_dedup import jaccard_components
from arrears.llm.packing import assemble_sequences, pack_pieces
from arrears.llm.sharding import assign_shards
from arrears.llm.spelling import group_spellings, word_occurrences
from arrears.llm.token_files import read_token_files, write_token_files
from arrears.llm.tokens import token_pieces, tokenizer_file
from arrears.sources.output import Output
from arrears.sources.scratch import Scratch, write_temporary
from arrears.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
END_OF_STORED_DOCUMENT = 2
SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
TOXIC_SCORE = 0.7


def packed_sequences(
    spark: SparkSession,
    tables: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return packing_manifest(docs, tokenizers, output)


def packing_manifest(
    docs: DataFrame, tokenizers: str | None = None, output: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids.

    If ``output`` is set, also write the ``manifest`` and ``sequences`` tables to that directory.
    """
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizers)
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if output is None:
        return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    writer = Output(docs.sparkSession, output)
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    with Scratch(writer.spark) as scratch:
        packed = scratch.stage(packed)
        writer.table("sequences", assemble_sequences(packed))
        return writer.table("manifest", packed.drop("ids"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stratified_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all documents to 40 shards with equal row counts, stratified by source."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "source"])
    content = "binary(coalesce(text, ''))"
    digests = docs.selectExpr(
        "doc_id",
        "source",
        f"length({content}) + 16L AS size",
        f"crc32({content}) AS text_crc32",
    )
    return assign_shards(digests, SHARDS, keep=["size", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    columns = ["vec_id", "embedding", "label"]
    return cosine_components(read_table(spark, tables, "embeddings", columns))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard_components(
        read_table(spark, tables, "documents", ["doc_id", "text"])
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, tables, "pages", ["page_id", "url", "html"])
    return (
        fit_block_classifier(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"]).select(
        "doc_id", "text"
    )
    labels = read_table(spark, tables, "labels", ["doc_id", "toxic"])
    held_out = _in_fold(1, of=3)
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    config = LexiconTrainingConfig(even_odds_score=TOXIC_SCORE)
    scored = fit_lexicon(docs, labels.filter(~held_out), training=config).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, tables, "documents", ["doc_id", "text"])
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words each document contributes to the training mixture."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "source"])
    return training_mixture(docs).accounts()


def training_mixture(docs: DataFrame) -> Mixture:
    """Mix sources to 1.5x the corpus size, cycling weights 5, 2 and 1, for at most two epochs."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def rotated_chats(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Render every conversation once per participant, as text and as tokens, with loss masks."""
    turns = read_table(
        spark, tables, "conversations", ["conv_id", "turn", "role", "text"]
    )
    tokenizer_path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return with_token_masks(rotate_perspectives(turns), tokenizer_path).drop("messages")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return rank_documents(
        docs, read_table(spark, tables, "benchmark", ["item_id", "text"])
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Lead every word of the documents to the more frequent spelling that it is a variant of."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return group_spellings(word_occurrences(docs))


def stored_token_ids(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to flat token files, then read them back and checksum each document.

    If ``output`` is not set, the files are temporary and last until the application ends.
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizers)

    def write(output_dir: str) -> str:
        write_token_files(docs, output_dir, tokenizer_path, END_OF_STORED_DOCUMENT)
        return output_dir

    stored = read_token_files(
        spark, write(output) if output else write_temporary(spark, write)
    )
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids match no fold and are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
