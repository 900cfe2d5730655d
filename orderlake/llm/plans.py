"""Run the corpus operators with production settings on a directory of exported tables.

Where a result can be expressed in SQL, a straightforward DuckDB reference query follows the plan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from orderlake.llm.decontamination import find_leaks
from orderlake.llm.jaccard_join import find_groups_with_link_counts
from orderlake.llm.language import train_language_model
from orderlake.llm.mixing import plan_mix
from orderlake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from orderlake.llm.shingle_sets import SimilarityConfig
from orderlake.llm.substring_dedup import remove_duplicate_substrings
from orderlake.llm.token_counts import count_tokens, get_tokenizer_path
from orderlake.llm.toxicity import THRESHOLD, train_toxicity_model
from orderlake.llm.url_filter import classify_urls
from orderlake.sources.tables import load_table, create_inline_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the regex-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and summarize each document's remaining text."""
    single_spaced = trim(regexp_replace("text", r" \s+|[\x09-\x0D]\s*", " "))
    return remove_duplicate_substrings(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS run, count(*) OVER onward = 20 AS whole
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counts_df = count_tokens(
        load_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 5, 2 and 1, and report the words sampled per document."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_df = plan_mix(load_table(spark, data_dir, "documents"))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = create_inline_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(load_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) best ON true
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 90% or more Jaccard similarity of three-word shingles and count links."""
    docs = load_table(spark, data_dir, "documents")
    return find_groups_with_link_counts(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, one) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links USING (one)
), degrees AS (
    SELECT one AS doc_id, count(*) AS degree FROM links WHERE one <> other GROUP BY one
)
SELECT doc_id, n_shingles, min(one) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN reach USING (doc_id) LEFT JOIN degrees USING (doc_id)
GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, with the matching items and spans."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    fields = ("item_id", "start", "end", "edits")
    spans = transform(
        "leaks", lambda leak: concat_ws(":", *(leak[field] for field in fields))
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(spans, ",").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
