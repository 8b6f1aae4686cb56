"""Entry points that run each operator on a full table from a folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from tillwise.llm import mixing, quality, secret_scan, sharding, top_k, whitening
from tillwise.llm.corpus import is_held_out, read_table, text_or_empty, words
from tillwise.llm.jaccard_join import similarity_classes
from tillwise.llm.language_model import fit_language_model
from tillwise.llm.line_dedup import remove_similar_lines
from tillwise.llm.packing import pack_documents
from tillwise.llm.substring_dedup import remove_repeated_passages
from tillwise.llm.token_alignment import CorpusLinks, align_documents
from tillwise.llm.toxicity import fit_toxicity
from tillwise.session import new_scratch_path, stage

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_MODULUS = 50
NUM_SHARDS = 40
QUANTISATION_OFFSET = 100_000
WHITENED_COMPONENTS = 8


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels for a third of the ids are held out to evaluate the classifier."""
    held_out = is_held_out(3)
    docs = read_table(spark, folder, "documents")
    scored = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = remove_similar_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words each document contributes, including repeats, to a mix 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents")
    row_plan = mixing.distribute_copies_to_rows(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    return row_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from earlier documents, and checksum the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    checksum = sha2(concat_ws(" ", words(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics and rule results. `base_failed` flags too short or too repetitive texts."""
    evaluated = quality.with_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "quality.*"
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names),
        arrays_overlap("broken_rules", lit(["length", "repeated_words"])).alias(
            "base_failed"
        ),
        (size("broken_rules") == 0).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantise(read_table(spark, folder, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), vectors
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return similarity_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the spans of likely secrets in each document. With a `ledger_dir`, later runs scan incrementally."""
    ledger = secret_scan.SecretLedger(
        spark, ledger_dir or new_scratch_path(spark, "ledger")
    )
    scanned = ledger.scan(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def jump_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard with 41. Shards depend only on the key."""
    manifest = sharding.build_shard_manifest(
        read_table(spark, folder, "documents"), NUM_SHARDS
    )
    new_shard = sharding.shard_id_column(NUM_SHARDS + 1).alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's whitened coordinates on the top eight components, and the overall whitening error."""
    vectors = whitening.quantise_with_offset(
        read_table(spark, folder, "embeddings"), offset=QUANTISATION_OFFSET
    )
    model = whitening.fit_whitening(vectors, padding=QUANTISATION_OFFSET)
    whitened = stage(model.apply(vectors, WHITENED_COMPONENTS))
    explained_variance = lit(model.explained()[:WHITENED_COMPONENTS].tolist()).cast(
        "array<double>"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained_variance[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened)).cast("double").alias("identity_error"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model. A fifth of the ids are held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(5)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how frequent its links are across the corpus."""
    metric_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    doc_stats = CorpusLinks(
        align_documents(read_table(spark, folder, "documents"))
    ).documents()
    return doc_stats.select(
        "doc_id", *metric_cols, col("fingerprint").alias("groups_sha256")
    )
