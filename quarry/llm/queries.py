"""Ready-made corpus jobs: each takes (spark, data_dir) and reads whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    exact_dedup,
    html_text,
    mixing,
    ngram_join,
    packing,
    personal_data,
    phrases,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

URL_RULES = (
    url_filter.UrlRule(url_filter.ALLOW, "org", "/"),
    url_filter.UrlRule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.UrlRule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.UrlRule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.UrlRule(url_filter.BLOCK, "com", "/de/"),
)
# One labelled document in five is kept out of the fit, to measure accuracy on.
FOLDS = 5


def _span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, laid out as it is read."""
    return html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the id that stays of its group of equal texts, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard index of 0.75 or more on their five-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ngram_join.similar_documents(docs)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).drop("text")
    by_start = F.array_sort(F.concat("form_spans", "random_spans"), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    return found.select(
        "doc_id",
        *[_count_kind(F.col("form_spans"), form.kind).alias(f"n_{form.kind}") for form in secret_scan.FORMS],
        F.sha2(_span_list(F.col("form_spans")), 256).alias("base_sha256"),
        _span_list(by_start).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by fixed form, a digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_on_documents(docs)).drop("text")
    fixed, kinds = F.col("fixed_spans"), F.array(*map(F.lit, personal_data.KINDS))

    def by_kind(a: Column, b: Column) -> Column:
        x, y = (F.struct(F.array_position(kinds, s["kind"]), s["start"]) for s in (a, b))
        return F.when(x < y, -1).when(x > y, 1).otherwise(0)

    return found.select(
        "doc_id",
        *[_count_kind(fixed, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_span_list(fixed), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat(fixed, "added_spans"), by_kind)).alias("spans"),
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's URL accepted or rejected, by the longest rule that fits or by the language models."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def labels_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels of the documents that are not held out."""
    return read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~is_held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_documents(docs, labels_to_learn(spark, data_dir)))
    score = F.col("toxicity")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents").select("lang", "text"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, read back from the compact files just written."""
    docs, folder = read_table(spark, data_dir, "documents").select("doc_id", "text"), new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the first 16 principal components, one row for each of them.

    A deviation that doesn't fit into 64 bits is null.
    """
    found = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    shares = F.array(*(F.lit(variance / found.total_variance) for variance in found.variances)).cast("array<double>")
    rows = found.rows.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
