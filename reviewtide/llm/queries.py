"""Queries that run the corpus operators with production settings on full tables in a data directory.

The ``_SQL`` constants are equivalent DuckDB queries, to the extent that SQL can express the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.llm.inputs import read_table
from reviewtide.llm.jaccard import find_similar_components
from reviewtide.llm.language import TrigramLanguageModel, identify_languages
from reviewtide.llm.mixing import plan_mix, cyclic_weights
from reviewtide.llm.neighbours import build_index, search_index
from reviewtide.llm.packing import pack_documents
from reviewtide.llm.quality import QualityClassifier
from reviewtide.llm.repeats import remove_byte_spans, with_repeated_spans
from reviewtide.llm.runtime import text_or_empty
from reviewtide.llm.simhash import compute_fingerprints, with_near_counts
from reviewtide.llm.token_counts import build_token_count_lookup, with_token_counts
from reviewtide.llm.tokenizing import read_tokenizer
from reviewtide.llm.url_filter import apply_url_rules, build_rule_table

MIN_QUALITY_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

REPEATED_BYTES_SQL = """
WITH docs AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
tiles AS MATERIALIZED (
    SELECT doc_id, tile, substr(digits, 2 * tile + 1, 2 * (200 + 49)) AS digits
    FROM (SELECT *, unnest(range(0, len(digits) // 2, 200)) AS tile FROM docs)),
windows AS (
    SELECT doc_id, tile + step AS place, substr(digits, 2 * step + 1, 100) AS content
    FROM (SELECT *, unnest(range(least(len(digits) // 2, 200))) AS step FROM tiles)),
starts AS (
    SELECT *, len(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM starts),
runs AS (SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND NOT follows) AS n_spans,
    sha256(unhex(coalesce(string_agg(content[:2], '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM docs LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, sum(sum(size)) OVER () AS total,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source),
levels AS (
    SELECT 0::DOUBLE AS level
    UNION SELECT (max(total) - 3 * sum(source_size * is_full::INT)) / sum(weight) FILTER (NOT is_full)
    FROM (SELECT *, level * weight > 3 * source_size AS is_full FROM sources, levels) GROUP BY level)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""

URL_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
rules(suffix, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('www.example.com', '/en/', 'allow'),
        ('example.com', '/en/', 'block'), ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that also occur in an earlier one, and hash the remaining bytes."""
    docs = with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    spans = F.col("repeated_spans")
    data = F.col("data")
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return docs.withColumn("data", text_or_empty().cast("binary")).select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(data, spans), 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Flag the deterministic one-third holdout split used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a quality classifier on the corpus, excluding held-out labels."""
    return QualityClassifier.fit(
        docs,
        labels.filter(~is_held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag those whose labels were held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).with_scores(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), read_tokenizer(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the number of other documents within Hamming distance 6."""
    return with_near_counts(
        compute_fingerprints(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling weights 5, 2 and 1 over the sorted sources."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its URL or an alias."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product, using every 20th embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a trigram model trained on the documents."""
    model = TrigramLanguageModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the 2048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer(COUNTING_TOKENIZER)
    return with_token_counts(
        docs, tokenizer, build_token_count_lookup(docs, tokenizer)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )
