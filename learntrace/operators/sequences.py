"""Fixed-length training windows and point-in-time evaluation contexts.

Histories are never gathered whole.  Rows are numbered within their user
(``number_groups``, which spreads very large histories), and then:

* a training row is sent to the (at most ``ceil(W / S) + 1``) windows that
  cover it and rows are grouped by ``(user_id, window_start)``, so no group
  exceeds ``W`` rows;
* for evaluation, only hold-out rows and each user's last ``W - 1`` training
  rows are kept; they are grouped into blocks of ``W`` positions, each row
  also joining the following block, so a target's frame (itself and up to
  ``W - 1`` earlier rows) always lies inside one group of at most ``2 W``.
  A group is sorted once, and each context is a slice of its arrays.

All but very large histories take one shuffle, on the user.

Token conventions: 0 is padding and 1 is the start token; question tokens are
``content_id + 2``, part tokens ``part + 1`` (0 when the question is unknown),
response tokens ``answer + 2`` (2 wrong, 3 right).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.cleaning import elapsed_seconds
from learntrace.operators.history import with_part_token
from learntrace.operators.ordering import GroupSizes, group_sizes, number_groups, number_within, separate

ORDER = ["timestamp", "row_id"]
ANSWER = ["content_id", "prior_question_elapsed_time", "answered_correctly"]


def slot_items(q: DataFrame, questions: DataFrame) -> DataFrame:
    """Question rows with their token columns (``tok``, ``part_token``, ``el``, ``y``)."""
    return with_part_token(q, questions).withColumns({
        "tok": F.col("content_id").cast("long") + F.lit(2),
        "el": elapsed_seconds("prior_question_elapsed_time"),
        "y": F.col("answered_correctly").cast("long"),
    })


def pad(arr: Column, width: int, value) -> Column:
    """Right-pad an array with ``value`` to ``width`` elements."""
    return F.concat(arr, F.array_repeat(F.lit(value), F.lit(width) - F.size(arr)))


def _mask(arr: Column) -> Column:
    return F.transform(arr, _is_set)


def _is_set(token: Column) -> Column:
    return F.when(token > 0, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")


def response_tokens(labels: Column) -> Column:
    """Start token, then each earlier slot's answer + 2 (one per real slot)."""
    n = F.size(labels)
    shifted = F.transform(F.slice(labels, 1, F.greatest(n - F.lit(1), F.lit(0))),
                          lambda y: y + F.lit(2))
    return F.when(n > 0, F.concat(F.array(F.lit(1).cast("long")), shifted)).otherwise(
        F.array().cast("array<bigint>"))


def window_starts(p: Column, n: Column, width: int, stride: int) -> Column:
    """Distinct starts of the windows that cover history position ``p`` of ``n``.

    Candidates are ``0, S, 2S, ... < n``; each moves to ``min(s, max(0, n - W))``.
    """
    tail = F.greatest(F.lit(0), n - F.lit(width))
    k_lo = F.greatest(F.lit(0), F.ceil((p - F.lit(width - 1)) / F.lit(stride)))
    k_hi = F.floor(F.least(p, tail) / F.lit(stride))
    regular = F.when(k_hi >= k_lo, F.transform(F.sequence(k_lo, k_hi),
                                              lambda k: k * F.lit(stride))) \
        .otherwise(F.array().cast("array<bigint>"))
    last_candidate = F.floor((n - F.lit(1)) / F.lit(stride)) * F.lit(stride)
    clamped = (last_candidate > tail) & (p >= tail)
    return F.array_distinct(F.concat(
        regular, F.when(clamped, F.array(tail.cast("long"))).otherwise(
            F.array().cast("array<bigint>"))))


def training_windows(train: DataFrame, questions: DataFrame, width: int = 100,
                     stride: int = 100) -> DataFrame:
    """Padded training examples, one row per ``(user_id, window_start)``.

    ``train`` holds the training question rows, each delivery once.
    """
    rows = train.select("user_id", *ORDER, *ANSWER)
    numbered = number_groups(rows, "user_id", ORDER, "p", "n", group_sizes(train, "user_id"))
    placed = slot_items(numbered, questions).select(
        "user_id", "p", "tok", "part_token", "timestamp", "el", "y",
        F.explode(window_starts(F.col("p"), F.col("n"), width, stride)).alias("window_start"))
    item = F.struct((F.col("p") - F.col("window_start")).alias("slot"), "tok", "part_token",
                    "timestamp", "el", "y")
    grouped = placed.groupBy("user_id", F.col("window_start").cast("int").alias("window_start")) \
        .agg(F.array_sort(F.collect_list(item)).alias("w"))
    return grouped.select(
        "user_id", "window_start",
        pad(F.col("w.tok"), width, 0).alias("input_ids"),
        pad(F.col("w.part_token"), width, 0).alias("category_ids"),
        pad(F.col("w.timestamp"), width, 0).alias("timestamp"),
        pad(F.transform("w.el", lambda x: x.cast("float")), width, 0.0).cast("array<float>")
        .alias("elapsed_time"),
        pad(response_tokens(F.col("w.y")), width, 0).alias("response_ids"),
        pad(F.transform("w.y", lambda x: x.cast("float")), width, 0.0).cast("array<float>")
        .alias("target"),
    ).withColumns({
        "attention_mask": _mask(F.col("input_ids")),
        "decoder_attention_mask": _mask(F.col("response_ids")),
    })


def content_dedupe_window_candidates(train: DataFrame, questions: DataFrame,
                                     width: int = 100, stride: int = 100) -> DataFrame:
    """Window candidates under the content-based dedupe rule.

    Candidate ``k`` starts at ``min(kS, max(0, n - W))``.  When ``n >= W`` a
    candidate with ``kS > 0`` and ``kS + W >= n`` is dropped if its question
    ids equal, in order, those of candidate ``k - 1``.  Short histories
    (``n < W``) keep one copy of the start-0 window per candidate.
    """
    windows = training_windows(train, questions, width, stride).select(
        "user_id", "window_start", "input_ids")
    sizes = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    tail = F.greatest(F.lit(0), F.col("n") - F.lit(width))
    last_k = F.floor((F.col("n") - F.lit(1)) / F.lit(stride))
    ws = F.col("window_start")
    own = F.when(ws % F.lit(stride) == 0, F.array((ws / F.lit(stride)).cast("long"))) \
        .otherwise(F.array().cast("array<bigint>"))
    first_clamped = F.floor(tail / F.lit(stride)) + F.lit(1)
    clamped = F.when((ws == tail) & (last_k >= first_clamped),
                     F.sequence(first_clamped, last_k)).otherwise(F.array().cast("array<bigint>"))
    cands = windows.join(sizes, "user_id").select(
        "user_id", "window_start", "input_ids", "n",
        F.explode(F.array_distinct(F.concat(own, clamped))).alias("candidate"))
    prev_start = F.least((F.col("candidate") - F.lit(1)) * F.lit(stride), tail)
    cands = cands.withColumn("prev_start", prev_start.cast("int"))
    prev = windows.select("user_id", F.col("window_start").alias("prev_start"),
                          F.col("input_ids").alias("prev_ids"))
    joined = cands.join(prev, ["user_id", "prev_start"], "left")
    is_tail = (F.col("candidate") > 0) & (F.col("candidate") * F.lit(stride) + F.lit(width)
                                          >= F.col("n"))
    drop = (F.col("n") >= F.lit(width)) & is_tail & (F.col("input_ids") == F.col("prev_ids"))
    return joined.filter(~F.coalesce(drop, F.lit(False))).select(
        "user_id", F.col("candidate").cast("int").alias("candidate"), "window_start",
        "input_ids")


def context_rows(split: DataFrame, width: int, sizes: GroupSizes) -> DataFrame:
    """Rows that can enter a context, with ``p`` = position in the whole history.

    The hold-out is a suffix of each history, so only the hold-out rows and
    the last ``W - 1`` training rows of users with hold-out rows matter.
    """
    small, spread = separate(split, "user_id", sizes)
    history = Window.partitionBy("user_id")
    first = F.min(F.when(F.col("split") == "valid", F.col("p"))).over(history)
    needed = small.withColumn("p", (F.row_number().over(history.orderBy(*ORDER)) - 1).cast("long")) \
        .withColumn("_first", first).where(F.col("p") > F.col("_first") - F.lit(width)).drop("_first")
    return needed if spread is None else needed.unionByName(_spread_context_rows(spread, width))


def _spread_context_rows(items: DataFrame, width: int) -> DataFrame:
    """``context_rows`` of very large histories.

    The training tail is a top-k per user, which Spark limits inside each task before the shuffle,
    so such a history never moves whole; only hold-out rows are numbered in full.
    """
    targets = items.filter(F.col("split") == "valid")
    train = items.filter(F.col("split") == "train").join(
        targets.select("user_id").distinct(), "user_id", "left_semi")
    n_train = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    latest = Window.partitionBy("user_id").orderBy(F.desc("timestamp"), F.desc("row_id"))
    tail = train.withColumn("_back", F.row_number().over(latest)).filter(
        F.col("_back") <= F.lit(width - 1))
    tail = tail.join(n_train, "user_id").withColumn(
        "p", (F.col("n_train") - F.col("_back")).cast("long")).drop("_back", "n_train")
    valid = number_within(targets, "user_id", ORDER, "_v")
    valid = valid.join(n_train, "user_id", "left").withColumn(
        "p", (F.coalesce(F.col("n_train"), F.lit(0)) + F.col("_v")).cast("long")
    ).drop("_v", "n_train")
    return tail.unionByName(valid)


def evaluation_contexts(split: DataFrame, questions: DataFrame, width: int = 100) -> DataFrame:
    """One point-in-time context per hold-out row (the target).

    The frame is the target and up to ``W - 1`` earlier question rows of the
    whole history.  Earlier frame rows with the target's timestamp are
    removed (their answers are not known yet) and not replaced; the target's
    elapsed time is that of the first frame row with its timestamp.
    Timestamps pad with -1, everything else with 0.
    """
    rows = split.select("user_id", *ORDER, *ANSWER, "split", "is_epoch_valid")
    needed = slot_items(context_rows(rows, width, group_sizes(split, "user_id")), questions)
    own = F.floor(F.col("p") / F.lit(width))
    item = F.struct(
        "p", "timestamp", "tok", "part_token", F.col("el").cast("float").alias("el"),
        (F.col("y") + F.lit(2)).alias("answer"), _is_set(F.col("tok")).alias("seen"),
        _is_set(F.col("y") + F.lit(2)).alias("told"), "row_id", "y", "is_epoch_valid",
        ((F.col("split") == "valid") & (F.col("block") == own)).alias("target"))
    groups = needed.withColumn("block", F.explode(F.array(own, own + F.lit(1)))).groupBy(
        "user_id", "block").agg(
        F.array_sort(F.collect_list(item)).alias("g"), F.max(item["target"]).alias("_any"))
    parts = ["timestamp", "tok", "part_token", "el", "answer", "seen", "told"]
    arrays = groups.where("_any").select("g", *[F.col(f"g.{c}").alias(f"all_{c}") for c in parts])
    targets = arrays.select(*[f"all_{c}" for c in parts], F.posexplode("g").alias("i", "it")).where("it.target")
    # Rows of the target's own time come right before it: the context ends where they begin.
    start = F.greatest(F.col("i") - F.lit(width - 1), F.lit(0))
    same = (F.array_position("all_timestamp", F.col("it.timestamp")) - 1).cast("int")
    framed = targets.withColumn("start", start).withColumn("end", F.greatest(same, F.col("start")))
    framed = framed.withColumn("kept", F.col("end") - F.col("start"))

    def context(name: str, last: Column, fill: Column) -> Column:
        return F.concat(F.slice(f"all_{name}", F.col("start") + 1, F.col("kept")), F.array(last),
                        F.array_repeat(fill, F.lit(width - 1) - F.col("kept")))

    def answers(name: str, first: Column, fill: Column) -> Column:
        return F.concat(F.array(first), F.slice(f"all_{name}", F.col("start") + 1, F.col("kept")),
                        F.array_repeat(fill, F.lit(width - 1) - F.col("kept")))

    none, zero, one = F.lit(0).cast("long"), F.lit(0.0).cast("float"), F.lit(1.0).cast("float")
    return framed.select(
        "it.row_id", F.col("it.y").cast("int").alias("label"), "it.is_epoch_valid",
        context("tok", F.col("it.tok"), none).alias("input_ids"),
        context("part_token", F.col("it.part_token"), none).alias("category_ids"),
        context("timestamp", F.col("it.timestamp"), F.lit(-1).cast("long")).alias("timestamp"),
        context("el", F.get("all_el", F.col("end")), zero).alias("elapsed_time"),
        answers("answer", F.lit(1).cast("long"), none).alias("response_ids"),
        context("seen", F.col("it.seen"), zero).alias("attention_mask"),
        answers("told", one, zero).alias("decoder_attention_mask"))


def prepend_start(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Start-prefixed arrays (length W + 1) and the previous view (drop last)."""
    one = F.lit(1).cast("long")
    with_start = {
        "input_ids_with_start": F.concat(F.array(one), F.col("input_ids")),
        "category_ids_with_start": F.concat(F.array(one), F.col("category_ids")),
        "timestamp_with_start": F.concat(F.array(F.lit(-1).cast("long")), F.col("timestamp")),
        "attention_mask_with_start": F.concat(F.array(F.lit(1.0).cast("float")),
                                              F.col("attention_mask")),
    }
    out = examples.select(*keys, *[v.alias(k) for k, v in with_start.items()])

    def drop_last(c: str) -> Column:
        return F.slice(F.col(c), 1, F.size(F.col(c)) - F.lit(1))

    return out.withColumns({
        "previous_input_ids": drop_last("input_ids_with_start"),
        "previous_category_ids": drop_last("category_ids_with_start"),
        "previous_timestamp": drop_last("timestamp_with_start"),
    })


def epoch_batches(examples: DataFrame, keys: list[str], n_epochs: int, seed: int,
                  batch_size: int = 128) -> DataFrame:
    """Per epoch, number examples in a seeded random order and cut into batches.

    The order key is the md5 of ``seed:epoch:key``, so it never depends on
    partitioning; numbering uses the skew-safe ``number_within`` per epoch.
    """
    key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    draws = examples.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(n_epochs)))
                            .alias("epoch")).withColumn(
        "_draw", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string"),
                                   key_text)))
    numbered = number_within(draws, "epoch", ["_draw", *keys], "_n")
    return numbered.select("epoch", *keys,
                           F.floor(F.col("_n") / F.lit(batch_size)).cast("long").alias("batch"))
