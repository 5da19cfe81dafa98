"""The operators applied to whole tables: each job takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import align_tokenizers
from quarry.llm.curve_neighbours import nearest_neighbours
from quarry.llm.exact_dedup import group_equal_texts
from quarry.llm.fill_in_middle import fill_in_middle, original_text
from quarry.llm.fingerprints import fingerprint_hashes, fingerprint_text, likeness, winnow, with_edited_fingerprint, with_next
from quarry.llm.html_text import extract_text
from quarry.llm.language_id import fit_languages, predict_languages
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.minhash import near_duplicates
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack_documents
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.url_filter import ALLOW, BLOCK, judge_urls
from quarry.session import scratch_path
from quarry.sources.tables import read_table

#: Host, start of the path, verdict.
URL_RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
             ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter comes from the next document."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, ["text", "own"], lambda x: x.withColumn("own", winnow(F.col("text"))))
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - changed), F.substring("next_text", F.lit(1), changed))
    marked = docs.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next_own",
                         (n - changed).alias("same"))
    marked = with_edited_fingerprint(marked, "other", "edited", "same", "own")
    hashed = marked.withColumns({f"{c}_hashes": fingerprint_hashes(F.col(c)) for c in ("own", "other", "next_own")})
    return hashed.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         fingerprint_text(F.col("own")).alias("fingerprint"),
                         fingerprint_text(F.col("other")).alias("edited_fingerprint"),
                         likeness(F.col("own_hashes"), F.col("other_hashes")).alias("near_edited"),
                         likeness(F.col("own_hashes"), F.col("next_own_hashes")).alias("near_next"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix with source weights 3, 1, 2 in turn takes of every document."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "shard")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048."""
    return pack_documents(read_table(spark, base, "documents"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to seekable files and report what reading them back gives."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder)
    return read_token_files(spark, folder)


def page_layout_text(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every page with its layout."""
    return extract_text(read_table(spark, base, "pages").select("page_id", "html"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to crawl every page's URL, by rules first and by boosted trees for the rest."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES).drop("url")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that earlier text holds already."""
    return drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every text, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, base, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.filter(~F.col("held_out")))
    return docs.withColumn("p", predict_languages(docs, model)).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def equal_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of every group whose texts are equal but for the case of A to Z."""
    return group_equal_texts(read_table(spark, base, "documents"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common the matches are."""
    return align_tokenizers(read_table(spark, base, "documents"))[0]


def middle_last_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, with a check that the arrangement can be undone."""
    docs = fill_in_middle(read_table(spark, base, "documents"))
    original = original_text(F.col("output"), F.col("form"))
    return docs.withColumn("restored_sha256", F.sha2(original, 256)).drop("output")
