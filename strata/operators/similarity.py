"""Edit-distance similarity join without enumerating all pairs of a block.

Pigeonhole filter (as in Li et al., "PassJoin", VLDB 2011): split a string of length L into tau + 1
segments. If two strings are within edit distance tau, at least one segment of either survives
unedited in the other, shifted by delta places where |delta| + |(L_probe - L) - delta| <= tau. So
every qualifying pair shares an exact key ``(block, L, segment number, segment text)`` between the
segments of one string and same-length substrings of the other near the same position.

Candidate pairs therefore come from an equi-join on that key (each string emits a small, fixed number
of keys), and only candidates are verified with Spark's ``levenshtein``. Strings shorter than
tau + 1 characters cannot be split into non-empty segments; pairs of two such strings are compared
directly within their block (there are few distinct short strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _segment_layout(length, i, k):
    """(start, length) of segment ``i`` of ``k`` for a string of ``length`` (Column arithmetic)."""
    base = F.floor(length / F.lit(k)).cast("int")
    long_from = F.lit(k) - (length % F.lit(k))
    seg_len = base + F.when(F.lit(i) >= long_from, 1).otherwise(0)
    seg_start = base * F.lit(i) + F.greatest(F.lit(0), F.lit(i) - long_from)
    return seg_start, seg_len


def edit_distance_pairs(df: DataFrame, id_col: str, block_col: str, text_col: str, max_distance: int = 2) -> DataFrame:
    """Unordered pairs of distinct ids in the same block whose texts are within ``max_distance`` edits.

    Returns ``id_a, id_b`` (``id_a < id_b``), the block value and ``distance``. Distances count
    single-character insertions, deletions and substitutions over Unicode characters.
    """
    tau = max_distance
    k = tau + 1
    base = (df.select(F.col(id_col).alias("id"), F.col(block_col).alias("block"), F.col(text_col).alias("text"))
            .filter(F.col("id").isNotNull() & F.col("block").isNotNull() & F.col("text").isNotNull())
            .distinct()
            .withColumn("len", F.length("text")))

    # Index side: the k segments of every string long enough to have k non-empty segments.
    index_parts = []
    for i in range(k):
        start, seg_len = _segment_layout(F.col("len"), i, k)
        index_parts.append(F.struct(F.lit(i).alias("seg"), F.substring("text", start + 1, seg_len).alias("piece")))
    index = (base.filter(F.col("len") >= k)
             .select("id", "block", "len", F.explode(F.array(*index_parts)).alias("s"))
             .select(F.col("id").alias("id_s"), "block", F.col("len").alias("len_s"), "s.seg", "s.piece"))

    # Probe side: substrings of every string at the positions a surviving segment could occupy.
    combos = [(dl, i, delta) for dl in range(-tau, tau + 1) for i in range(k) for delta in range(-tau, tau + 1)
              if abs(delta) + abs(-dl - delta) <= tau]
    combo_col = F.array(*[F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("seg"), F.lit(d).alias("delta"))
                          for dl, i, d in combos])
    probe = base.select("id", "block", "text", "len", F.explode(combo_col).alias("c"))
    len_s = F.col("len") + F.col("c.dl")
    starts = []
    for i in range(k):
        s_i, l_i = _segment_layout(len_s, i, k)
        starts.append((i, s_i, l_i))
    seg_start = F.coalesce(*[F.when(F.col("c.seg") == i, s_i) for i, s_i, _ in starts])
    seg_length = F.coalesce(*[F.when(F.col("c.seg") == i, l_i) for i, _, l_i in starts])
    pos = seg_start + F.col("c.delta")
    probe = (probe.withColumns({"len_s": len_s, "__pos": pos, "__plen": seg_length})
             .filter((F.col("len_s") >= k) & (F.col("__pos") >= 0) & (F.col("__pos") + F.col("__plen") <= F.col("len")))
             .select(F.col("id").alias("id_r"), "block", "len_s", F.col("c.seg").alias("seg"),
                     F.substring("text", F.col("__pos") + 1, F.col("__plen")).alias("piece")))

    candidates = (probe.join(index, ["block", "len_s", "seg", "piece"])
                  .select(F.least("id_r", "id_s").alias("id_a"), F.greatest("id_r", "id_s").alias("id_b"), "block")
                  .filter(F.col("id_a") != F.col("id_b")))

    # Pairs of two short strings (fewer than k characters) are compared directly.
    short = base.filter(F.col("len") < k).select("id", "block")
    short_pairs = (short.alias("x").join(short.alias("y"), "block")
                   .filter(F.col("x.id") < F.col("y.id"))
                   .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), "block"))

    pairs = candidates.unionByName(short_pairs).distinct()
    texts = base.select("id", "block", "text")
    scored = (pairs.join(texts.select(F.col("id").alias("id_a"), "block", F.col("text").alias("text_a")), ["id_a", "block"])
              .join(texts.select(F.col("id").alias("id_b"), "block", F.col("text").alias("text_b")), ["id_b", "block"])
              .withColumn("distance", F.levenshtein("text_a", "text_b", tau)))
    return (scored.filter((F.col("distance") >= 0) & (F.col("distance") <= tau))
            .groupBy("id_a", "id_b", "block").agg(F.min("distance").cast("int").alias("distance")))
