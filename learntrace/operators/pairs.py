"""Pair tables inside examples: causal (query, key) slot pairs and the
attention-style features built on them.

Pairs are generated inside each example row with two explodes, so they never
cross a shuffle; aggregates over a query slot run map-side first because a
window's pairs are produced together.  Vectors come from the question vector
catalog (a bounded dimension table), looked up by token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.functions import time_features as tf
from learntrace.operators.questions import answerable

VECTOR_DIM = 32


def real_slots(mask: str = "attention_mask") -> Column:
    """Number of real slots; they form a prefix of the example."""
    return F.aggregate(F.col(mask), F.lit(0), lambda acc, m: acc + (m == 1).cast("int"))


def causal_pairs(examples: DataFrame, keys: list[str], strict: bool = False,
                 extra: list[str] | None = None) -> DataFrame:
    """``(keys, q_slot, k_slot, q_timestamp, k_timestamp, q_before, k_before)`` with ``k <= q``
    (``k < q`` when ``strict``) over real slots.

    ``before`` is the time of the slot before, -1 for slot 0.  Of each ``extra`` array column the
    query's and the key's value follow, named with ``q_`` and ``k_``.  A pair carries these values
    only, never the example's arrays.
    """
    slots = F.slice(F.arrays_zip(
        F.sequence(F.lit(0), F.size("timestamp") - 1).alias("slot"), F.col("timestamp"),
        F.concat(F.array(F.lit(-1).cast("long")), "timestamp").alias("before"),
        *[F.col(c) for c in extra or []]), F.lit(1), real_slots())
    queries = examples.select(*keys, slots.alias("slots")).select("*", F.explode("slots").alias("q"))
    earlier = F.slice("slots", F.lit(1), F.col("q.slot") + F.lit(0 if strict else 1))
    pairs = queries.select(*keys, "q", F.explode(earlier).alias("k"))
    values = ["timestamp", "before", *(extra or [])]
    return pairs.select(
        *keys, F.col("q.slot").alias("q_slot"), F.col("k.slot").alias("k_slot"),
        *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in values for side in ("q", "k")])


def simultaneous_flags(pairs: DataFrame) -> DataFrame:
    """``keep_self``: different times or the same slot; ``keep_cross``: t[q] != t[k - 1]."""
    return pairs.withColumns({
        "keep_self": (F.col("q_timestamp") != F.col("k_timestamp")) | (F.col("q_slot") == F.col("k_slot")),
        "keep_cross": F.col("q_timestamp") != F.col("k_before"),
    })


def pair_lags(pairs: DataFrame) -> DataFrame:
    """Minutes between query and key (not capped), with neither, both or one shifted by a step."""
    def minutes(later: str, earlier: str) -> Column:
        return F.greatest(F.col(later) - F.col(earlier), F.lit(0)).cast("double") / F.lit(tf.MS_PER_MINUTE)

    return pairs.withColumns({
        "lag_minutes": minutes("q_timestamp", "k_timestamp"),
        "shifted_lag_minutes": minutes("q_before", "k_before"),
        "query_shifted_lag_minutes": minutes("q_before", "k_timestamp"),
        "key_shifted_lag_minutes": minutes("q_timestamp", "k_before"),
    })


def vector_table(vectors: DataFrame) -> DataFrame:
    """``(tok, vector)`` with question tokens (question_id + 2)."""
    return vectors.select((F.col("question_id").cast("long") + F.lit(2)).alias("tok"),
                          F.col("vector"))


def zeros(dim: int = VECTOR_DIM) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def join_vectors(df: DataFrame, token: Column, out: str, vectors: DataFrame) -> DataFrame:
    """Left-join the token's vector; padding and unknown questions get NULL."""
    table = vector_table(answerable(vectors)).select(F.col("tok").alias(f"_{out}_tok"),
                                         F.col("vector").alias(out))
    return df.join(F.broadcast(table), token == F.col(f"_{out}_tok"), "left").drop(f"_{out}_tok")


def attach_vectors(df: DataFrame, token: Column, out: str, vectors: DataFrame,
                   dim: int = VECTOR_DIM) -> DataFrame:
    """Left-join the token's vector; padding and unknown questions get zeros."""
    return join_vectors(df, token, out, vectors).withColumn(out, F.coalesce(F.col(out), zeros(dim)))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, summed in double precision in order.

    A missing array gives 0, and the shorter of two arrays counts as filled up with zeros.
    """
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x.cast("double") * y.cast("double"),
                                                        F.lit(0.0)))
    return F.coalesce(F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v), F.lit(0.0))


def relative_weight(ratio: str, group: list[str]) -> Column:
    """``exp(ratio)`` over the largest of its group, which cannot overflow."""
    return F.exp(F.col(ratio) - F.max(ratio).over(Window.partitionBy(*group)))


def pooled_history(pairs: DataFrame, vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Softmax-weighted mean of the answers at earlier times per query slot.

    ``pairs`` holds causal pairs with ``input_ids`` and ``target``; answers given at the
    query's own time stay hidden.  Weight = exp(dot(v_q, v_k) / scale(lag)), relative to the
    slot's largest.
    """
    p = pairs.filter(F.col("k_timestamp") < F.col("q_timestamp"))
    p = join_vectors(p, F.col("q_input_ids"), "_vq", vectors)
    p = join_vectors(p, F.col("k_input_ids"), "_vk", vectors)
    lag = F.greatest(F.col("q_timestamp") - F.col("k_timestamp"), F.lit(0)).cast("double") \
        / F.lit(tf.MS_PER_MINUTE)
    p = p.withColumn("_ratio", dot(F.col("_vq"), F.col("_vk")) / tf.time_decay_scale(lag))
    p = p.withColumn("_w", relative_weight("_ratio", [*keys, "q_slot"]))
    return p.groupBy(*keys, "q_slot").agg(
        F.count(F.lit(1)).alias("n_keys"),
        (F.sum(F.col("_w") * F.col("k_target")) / F.sum("_w")).alias("pooled"))


def vector_matrix(vectors: DataFrame):
    """Token-indexed matrix of question vectors (row ``question_id + 2``).

    Question ids are ``smallint`` in the log, so only vectors of such ids are read: at
    most 32,768 rows.  The width is that of the longest vector.
    """
    import numpy as np
    rows = vectors.select("question_id", "vector").where(
        "question_id between 0 and 32767 and vector is not null").collect()
    mat = np.zeros((max((r["question_id"] for r in rows), default=0) + 3,
                    max((len(r["vector"]) for r in rows), default=1)))
    for r in rows:
        mat[r["question_id"] + 2, :len(r["vector"])] = r["vector"]
    return mat


def _lists(batch, name):
    import numpy as np
    col = batch.column(name)
    n = batch.num_rows
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, len(flat) // n if n else 0).astype(np.float64)


def pooled_history_kernel(examples: DataFrame, vectors: DataFrame, keys: list[str],
                          chunk: int = 128) -> DataFrame:
    """Same result as ``pooled_history`` over causal pairs, computed per
    window with NumPy: one similarity matrix per window instead of one row
    per pair.  Windows are processed in Arrow batches on the executors; the
    bounded vector matrix is broadcast.
    """
    import numpy as np
    import pyarrow as pa

    spark = examples.sparkSession
    mat = spark.sparkContext.broadcast(vector_matrix(vectors))
    key_fields = [examples.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + \
        ", q_slot int, n_keys bigint, pooled double"
    math_sqrt_dim = float(VECTOR_DIM) ** 0.5

    def run(batches):
        m = mat.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = _lists(batch, "input_ids").astype(np.int64)
            ts = _lists(batch, "timestamp")
            ys = _lists(batch, "target")
            real = _lists(batch, "attention_mask") == 1
            key_cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            for lo in range(0, batch.num_rows, chunk):
                sl = slice(lo, lo + chunk)
                v = m[np.clip(ids[sl], 0, len(m) - 1)] * (ids[sl] < len(m))[..., None]
                sim = np.einsum("bqd,bkd->bqk", v, v)
                lag = np.maximum(ts[sl][:, :, None] - ts[sl][:, None, :], 0) / 60000.0
                scale = math_sqrt_dim + 2.5 - 2.5 / (lag + 1.0)
                ratio = sim / scale
                # Times never fall over real slots, so an earlier time is an earlier slot.
                ok = (ts[sl][:, :, None] > ts[sl][:, None, :]) & real[sl][:, :, None] \
                    & real[sl][:, None, :]
                ratio = np.where(ok, ratio, -np.inf)
                top = ratio.max(axis=2, keepdims=True)
                w = np.exp(ratio - np.where(np.isfinite(top), top, 0.0))
                n_keys = ok.sum(axis=2)
                num = (w * ys[sl][:, None, :]).sum(axis=2)
                den = w.sum(axis=2)
                b_idx, q_idx = np.nonzero(n_keys > 0)
                arrays = [pa.array(kc[sl][b_idx]) for kc in key_cols]
                arrays += [pa.array(q_idx.astype(np.int32)),
                           pa.array(n_keys[b_idx, q_idx].astype(np.int64)),
                           pa.array(num[b_idx, q_idx] / den[b_idx, q_idx])]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=[*keys, "q_slot", "n_keys", "pooled"])

    cols = [*keys, "input_ids", "timestamp", "target", "attention_mask"]
    return examples.select(*cols).mapInArrow(run, schema)


def target_pool(contexts: DataFrame, vectors: DataFrame, chunk: int = 512) -> DataFrame:
    """Per evaluation context: weighted mean of the answers in its real slots before
    the target; NULL without keys.

    A context is one row, so its keys are weighed where the row is and none of them moves.
    """
    import numpy as np
    import pyarrow as pa

    columns = ["input_ids", "timestamp", "response_ids", "attention_mask", "decoder_attention_mask"]
    known = vectors.withColumn("vector", F.transform("vector", lambda x: F.coalesce(x, F.lit(0.0).cast("float"))))
    mat = contexts.sparkSession.sparkContext.broadcast(vector_matrix(known))
    math_sqrt_dim = float(VECTOR_DIM) ** 0.5

    def pool(batch):
        m = mat.value
        ids, ts, answers, real, told = (_lists(batch, c) for c in columns)
        ids, rows = ids.astype(np.int64), np.arange(len(ids))
        target = told.sum(axis=1).astype(int) - 1
        keys = (np.arange(ids.shape[1]) < target[:, None]) & (real == 1)
        v = m[np.clip(ids, 0, len(m) - 1)] * (ids < len(m))[..., None]
        sim = np.einsum("bkd,bd->bk", v, v[rows, target])
        lag = np.maximum(ts[rows, target][:, None] - ts, 0) / tf.MS_PER_MINUTE
        ratio = np.where(keys, sim / (math_sqrt_dim + 2.5 - 2.5 / (lag + 1.0)), -np.inf)
        top = ratio.max(axis=1, keepdims=True)
        w = np.exp(ratio - np.where(np.isfinite(top), top, 0.0))
        # The answer given in a slot is the next slot's response token.
        given = np.where(keys, np.roll(answers, -1, axis=1) - 2, 0.0)
        n_keys = keys.sum(axis=1)
        pooled = (w * given).sum(axis=1) / np.where(n_keys > 0, w.sum(axis=1), 1.0)
        return pa.RecordBatch.from_arrays(
            [batch.column("row_id"), pa.array(n_keys.astype(np.int64)), pa.array(pooled, mask=n_keys == 0)],
            names=["row_id", "n_keys", "pooled"])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                yield pool(batch.slice(start, chunk))

    return contexts.select("row_id", *columns).mapInArrow(run, "row_id bigint, n_keys bigint, pooled double")
