"""Predefined queries that each apply one operator, with default parameters, to the tables in a data directory.

The tables are `documents`, `labels`, `benchmark` and `pages`. DuckDB reference SQL is included where possible.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm import toxicity
from clickweir.llm.bpe import BytePairTokenizer
from clickweir.llm.capture_index import capture_histories
from clickweir.llm.decontamination import find_leaks
from clickweir.llm.documents import text_or_empty
from clickweir.llm.exact_repeats import remove_exact_repeats
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.passages import find_repeated_passages
from clickweir.llm.quality import rate_quality
from clickweir.llm.sharding import assign_shards
from clickweir.llm.tasks import materialize
from clickweir.llm.warc import read_archives, resolve_revisits, write_archives
from clickweir.storage import create_scratch_folder

SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    deduplicated = find_repeated_passages(table(spark, data_dir, "documents"))
    n_passages = F.size("passages").cast("bigint").alias("n_passages")
    return deduplicated.select(
        "doc_id",
        n_passages,
        _total_span_length("passages").alias("n_removed_words"),
        "text",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back with their positions in the capture index."""
    archives = write_archives(
        table(spark, data_dir, "pages"), create_scratch_folder(spark, "archives")
    )
    records = materialize(read_archives(archives, with_payloads=False))
    indexed = capture_histories(records).join(
        resolve_revisits(records), ["path", "offset"]
    )
    return indexed.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "captures",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
digested AS (SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5) & 31) + 1
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM digested
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the trusted set."""
    return rate_quality(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").where("quality = 1"),
    )


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
windows AS (
    SELECT n, unnest([{{'start': i, 'content': words[i:i + 7]}} FOR i IN range(1, len(words) - 6)], max_depth := 2)
    FROM split
),
repeats AS (SELECT n, start FROM windows QUALIFY count(*) OVER (PARTITION BY n, content) > 1),
covered AS (SELECT n, count(DISTINCT start + step) AS repeated FROM repeats, range(8) AS steps(step) GROUP BY n)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (n)
"""


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on `documents` using 75% of the labels in `data_dir`, holding out the rest for evaluation."""
    labels = table(documents.sparkSession, data_dir, "labels")
    return toxicity.ToxicityModel.fit(documents, labels.where(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    score = fit_toxicity(documents, data_dir).score(text_or_empty())
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, partitioned by language, source and length."""
    assignments = assign_shards(
        table(spark, data_dir, "documents"), ["lang", "source", "n_chars"], SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    return remove_exact_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking at Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin(table(spark, data_dir, "documents")).components(
        with_link_counts=True
    )


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlaps_ AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM overlaps_ JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id),
degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links GROUP BY one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(degree, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id) LEFT JOIN degrees USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, counting items with at least 80% containment."""
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("bigint")
    first_item = F.get("item_ids", 0)
    return leaks.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        "containment",
        first_item.alias("item_id"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark)
    encoded = table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode(text_or_empty()).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )
