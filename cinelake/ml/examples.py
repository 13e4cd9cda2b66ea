"""Training examples, the held-out split, label numbering and token encoding.

Examples are derived from the catalog exactly as the flat export reads back:
text is ``title + ' ' + summary`` (missing parts as ''), the label is the first
exported genre name (``Unknown`` when there is none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.genres import first_label, join_names
from cinelake.functions.text import tokens
from cinelake.operators.catalog import with_resolved
from cinelake.operators.order import positions

SPLIT_SEED = 42
TEST_PERCENT = 20
MAX_LEN = 256
PAD, START, END, UNSEEN = 0, 1, 2, 3
FIRST_TOKEN_ID = 4
# Largest vocabulary joined to tokens by broadcast; larger ones use a shuffle join.
BROADCAST_VOCAB_LIMIT = 500_000
# Largest label set numbered in one window task and joined to examples by broadcast.
SMALL_LABEL_LIMIT = 10_000


def _part(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(""))


def training_examples(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """``id, text, label`` for every catalog title."""
    resolved = with_resolved(catalog.select("id", "title", "summary", "genres", "source"), genre_map)
    return resolved.select(
        "id",
        F.concat(_part(F.col("title")), F.lit(" "), _part(F.col("summary"))).alias("text"),
        first_label(join_names(F.col("resolved"))).alias("label"),
    )


def hash_bucket(key: Column, seed: int | str) -> Column:
    """0..99 from the first 8 hex digits of ``md5('<seed>:' + key)``; independent of row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split(examples: DataFrame, seed: int | str = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """``examples`` plus ``is_test``: about ``test_percent``% of ids, chosen by hash."""
    return examples.withColumn("is_test", hash_bucket(F.col("id"), seed) < test_percent)


def label_index(examples: DataFrame) -> DataFrame:
    """``label, label_index``: distinct labels numbered 0..k-1 in code-point order.

    The labels are the genre vocabulary, usually tens of rows after a partial
    aggregation; a counted set that small is numbered in one ordered window,
    a larger one by the distributed sort of ``positions``.
    """
    labels = examples.select("label").distinct()
    if labels.count() <= SMALL_LABEL_LIMIT:
        number = F.row_number().over(Window.orderBy("label"))
        return labels.select("label", (number - 1).cast("int").alias("label_index"))
    ranked = positions(labels, [F.col("label").asc()], out="_pos")
    return ranked.select("label", (F.col("_pos") - 1).cast("int").alias("label_index"))


def vocabulary(train: DataFrame) -> DataFrame:
    """``token, token_id``: distinct tokens of the rows, most frequent first, ties by token; ids from 4."""
    counts = train.select(F.explode(tokens(F.col("text"))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = positions(counts, [F.col("n").desc(), F.col("token").asc()], out="rank")
    return ranked.select("token", (F.col("rank") + (FIRST_TOKEN_ID - 1)).cast("int").alias("token_id"))


def encode(examples: DataFrame, vocab: DataFrame, labels: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """``id, input_ids, attention_mask, label_index``: start, up to ``max_len - 2`` token ids, end, padding."""
    keep = max_len - 2
    cut = examples.select("id", F.slice(tokens(F.col("text")), 1, keep).alias("tok"))
    items = cut.select("id", F.posexplode("tok").alias("pos", "token"))
    if vocab.count() <= BROADCAST_VOCAB_LIMIT:
        vocab = F.broadcast(vocab)
    small_labels = F.broadcast(labels) if labels.count() <= SMALL_LABEL_LIMIT else labels
    ids = (
        items.join(vocab, "token", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("token_id", F.lit(UNSEEN)).alias("t"))))
             .alias("_l"))
        .select("id", F.transform("_l", lambda e: e["t"]).alias("_ids"))
    )
    body = F.coalesce(F.col("_ids"), F.array().cast("array<int>"))
    input_ids = F.concat(
        F.array(F.lit(START)), body, F.array(F.lit(END)),
        F.array_repeat(F.lit(PAD), F.lit(keep) - F.size(body)),
    )
    return (
        examples.select("id", "label")
        .join(ids, "id", "left")
        .join(small_labels, "label", "left")
        .select(
            "id",
            input_ids.cast("array<int>").alias("input_ids"),
            F.transform(input_ids, lambda x: F.when(x != PAD, 1).otherwise(0)).cast("array<int>").alias("attention_mask"),
            F.col("label_index").cast("int"),
        )
    )
