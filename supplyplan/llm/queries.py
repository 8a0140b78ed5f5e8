"""Queries that run each corpus operator on the full tables in a data directory and return a compact report."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from supplyplan.llm import language, mixing, secrets, toxicity, urls
from supplyplan.llm.chat_layouts import normalise_chat_records, collect_turns
from supplyplan.llm.chat_template import ChatTemplate, format_chats
from supplyplan.llm.collocations import mine_collocations
from supplyplan.llm.decontamination import find_contamination
from supplyplan.llm.exact_duplicates import fold_ascii, group_exact_duplicates
from supplyplan.llm.license_templates import MENTIONS
from supplyplan.llm.licenses import scan_licenses
from supplyplan.llm.near_duplicates import group_near_duplicates
from supplyplan.llm.neighbours import nearest_neighbours
from supplyplan.llm.set_links import Similarity
from supplyplan.llm.token_alignment import align_tokens, score_links
from supplyplan.llm.vocabularies import read_vocabulary
from supplyplan.operators.joins import union_all
from supplyplan.storage import checkpoint

URL_RULES = (
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)

# Weights are assigned to sources round-robin. The budget is 1.5x the corpus size, with at most 2 epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

# Brute-force DuckDB reference query for ``top_neighbours``. Assumes all vectors have the same dimension.
TOP_NEIGHBOURS_SQL = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS point
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.point, v.point) DESC, v.vec_id)::INT AS rank,
    v.vec_id,
    list_dot_product(q.point, v.point)::BIGINT AS score
FROM points q JOIN points v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
QUALIFY rank <= 10
"""

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# DuckDB reference query for ``exact_duplicate_groups`` that compares full texts.
EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept,
    sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW same_text AS (PARTITION BY folded)
"""

# DuckDB reference query for ``top_collocations`` that counts every phrase.
TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), windows AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM windows)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
), candidates AS (
    SELECT * FROM counts WHERE f >= 10 AND len(words) > 1
), holders AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000 * c.f::HUGEINT * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    WHERE NOT EXISTS (FROM holders h WHERE h.lang = c.lang AND h.words = c.words AND 100 * h.f >= 50 * c.f)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and best score, using plain mentions as the baseline."""
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    mentions = F.filter(
        "licenses",
        lambda match: match["template"].isin([mention.name for mention in MENTIONS]),
    )
    return scanned.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("licenses.label")), ",").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on labelled URLs."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, urls.fit_url_model(labelled_urls), URL_RULES).drop(
        "url"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document to meet every source's target."""
    docs = read(spark, data_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", mixing.word_count(col("text")).alias("size"))
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        doc_sizes, weights, MIX_BUDGET, MIX_EPOCHS, whole_documents=False
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and page; each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Pages also use their host and declared language
    as features; documents use their source as the host.
    """
    docs = read(spark, data_dir, "documents")
    pages = language.extract_page_features(read(spark, data_dir, "pages")).select(
        "page_id", "text", "host", "declared"
    )
    model = language.fit_language_model(docs)
    combined = union_all(
        docs.select("doc_id", "text", col("source").alias("host")), pages
    )
    predictions = language.predict_language(
        checkpoint(language.with_text_likelihoods(combined, model).drop("text")), model
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, using full matches of the known patterns as the baseline."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secrets.scan_secrets(
        docs, secrets.fit_randomness_model(secrets.build_weakly_labelled_samples(docs))
    )
    kinds = [pattern.kind for pattern in secrets.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(
            "secrets", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def to_sortable_match(finding: Column) -> Column:
        rank = array_position(lit([*kinds, "random"]), finding["kind"])
        label = concat_ws(":", finding["kind"], finding["match_start"], finding["end"])
        return struct(
            finding["match_start"].alias("start"),
            rank.alias("rank"),
            label.alias("label"),
        )

    def format_findings(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_match))["label"], ","
        )

    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group turn rows into conversations and run ``chat_report`` on them."""
    chats = collect_turns(read(spark, data_dir, "conversations"))
    return chat_report(
        chats.select("conv_id", to_json(struct("turns")).alias("record"))
    )


def chat_report(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each ``conv_id``'s JSON ``record``, then hash the turns and loss text parsed back from the output."""
    chats = format_chats(normalise_chat_records(records), template)
    parsed = chats.select(
        "conv_id",
        "layout",
        length("formatted").cast("long").alias("formatted_chars"),
        template.read_turns(col("formatted")).alias("turns"),
        array_join(
            template.read_trained(col("formatted"), col("loss_spans")), ""
        ).alias("trained"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the non-null ids for evaluation."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold and flag the one to keep per group."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), Similarity(percent=85)
    ).drop("row_key")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and report each group's retained document and text digest."""
    digest = sha2(fold_ascii(coalesce("text", lit(""))), 256)
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return group_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency."""
    vocab_a, vocab_b = (
        read_vocabulary(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = align_tokens(docs, vocab_a, vocab_b, [*count_cols, "links", "notation"])
    digest = (
        when(col("n_groups") > 0, sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = score_links(aligned.select("doc_id", *count_cols, "links", digest))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least 10 times."""
    return mine_collocations(read(spark, data_dir, "documents"))
