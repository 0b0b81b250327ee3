"""Finds secrets: known forms by pattern, others by tests of randomness.

Long tokens that no pattern names are tested as draws from their inferred encoding. Ordinary text has
uneven characters, so its chi-squared statistic grows with length; the chance of a value as low as the
token's is its p-value. A runs test and the correlation of neighbours must agree with randomness, which
rules out counting, repeated and sorted strings. Among tokens of similar length the false-discovery
rate is then held at a given level, so that many tokens tested don't make many false alarms.

Everything is column expressions. The driver reads one threshold for each length band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

#: Kinds in order: pattern, and the group of it that must have so many characters.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "random": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
#: Encodings in the order they are tried: pattern, alphabet, and how uneven ordinary text is in it
#: (the alphabet's size times the chance that two characters are equal, less one).
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.6),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.6),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.72),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
)
_SPAN = "struct<start: int, kind_order: int, end: int, kind: string, text: string>"
#: Steps of log10 p that are told apart.
_STEPS = 8


def matches(text: Column, kind: str) -> Column:
    """The leftmost matches of a kind that are long enough, with their places in characters.

    Spark has no function for places, but the lengths of matches and of the text between them give them.
    """
    pattern, group, least = PATTERNS[kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit([*PATTERNS].index(kind)).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.coalesce(pair["match"], F.lit("")).alias("text")).cast(_SPAN)
        long_enough = F.length(F.regexp_extract(pair["match"], pattern, group)) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(so_far["out"], F.array(span))).otherwise(so_far["out"]).alias("out"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda a: a["out"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def normal_tail(z: str) -> str:
    """SQL for the chance that a standard normal value is at most ``z``.

    A Chebyshev fit of the complementary error function: its relative error stays under 2e-7 however
    far out in the tail, where p-values of random tokens lie.
    """
    fit = "0.17087277D"
    for c in ("-0.82215223D", "1.48851587D", "-1.13520398D", "0.27886807D", "-0.18628806D", "0.09678418D", "0.37409196D", "1.00002368D", "-1.26551223D"):
        fit = f"({c} + u.t * {fit})"
    return f"""transform(array({z}), z -> transform(array(struct(z AS z, 1 / (1 + abs(z) / sqrt(8D)) AS t)), u ->
             transform(array(u.t * exp({fit} - u.z * u.z / 2) / 2), p -> IF(u.z > 0, 1 - p, p))[0])[0])[0]"""


def randomness(token: str) -> str:
    """SQL for the chance that ordinary text looks as random as the column ``token``.

    With an alphabet of ``k`` characters a random token has a chi-squared statistic near ``k - 1``; that
    of ordinary text is larger and grows with length. The chance is 1 where the statistic, the number
    of runs above and below the alphabet's middle or the correlation of neighbours is not what random
    characters give. ``transform(array(x), y -> ...)[0]`` names an intermediate value.
    """
    encoding = "CASE " + " ".join(
        f"WHEN {token} RLIKE '{pattern}' THEN struct('{letters}' AS letters, {len(letters)}D AS k, {uneven}D AS uneven)"
        for pattern, letters, uneven in ENCODINGS) + " END"
    return f"""
      transform(array({encoding}), e ->
      transform(array(transform(split(translate({token}, '-_', '+/'), ''), c -> instr(e.letters, c))), v ->
      transform(array(struct(
        cast(size(v) AS double) AS n,
        aggregate(v, 0D, (a, x) -> a + x) / size(v) AS mean,
        aggregate(sort_array(v), struct(0 AS last, 0L AS run, 0L AS sum), (a, x) -> CASE WHEN x = a.last
          THEN struct(x AS last, a.run + 1L AS run, a.sum + 2L * a.run + 1L AS sum)
          ELSE struct(x AS last, 1L AS run, a.sum + 1L AS sum) END).sum AS squares,
        aggregate(v, 0D, (a, x) -> a + IF(2 * x > e.k, 1D, 0D)) AS high,
        aggregate(v, struct(-1 AS last, 0D AS runs), (a, x) -> struct(IF(2 * x > e.k, 1, 0) AS last,
          a.runs + IF(a.last = IF(2 * x > e.k, 1, 0), 0D, 1D) AS runs)).runs AS runs)), s ->
      transform(array(struct(
        e.k * s.squares / s.n - s.n AS chi,
        2 * s.high * (s.n - s.high) / s.n + 1 AS runs,
        aggregate(v, struct(cast(null AS double) AS last, 0D AS both, 0D AS own), (a, x) -> struct(x - s.mean AS last,
          a.both + coalesce(a.last * (x - s.mean), 0D) AS both, a.own + (x - s.mean) * (x - s.mean) AS own)) AS serial)), q ->
      CASE WHEN abs(q.chi - (e.k - 1)) > 4 * sqrt(2 * (e.k - 1)) THEN 1D
           WHEN q.runs <= 2 OR abs(s.runs - q.runs) > 3 * sqrt((q.runs - 1) * (q.runs - 2) / (s.n - 1)) THEN 1D
           WHEN q.serial.own = 0 OR abs(q.serial.both / q.serial.own) * sqrt(s.n) > 3 THEN 1D
           ELSE {normal_tail("(q.chi - (e.k - 1) - (s.n - 1) * e.uneven) / sqrt(2 * (e.k - 1) + 4 * (s.n - 1) * e.uneven)")} END
      )[0])[0])[0])[0]"""


def _thresholds(tokens: DataFrame, rate: float) -> dict[int, int]:
    """For each length band the first step of -log10 p that keeps false discoveries under ``rate``.

    Tokens are counted by step, so neither all p-values nor a band's are ever sorted together.
    """
    more_extreme = Window.partitionBy("band").orderBy(F.desc("step"))
    counted = tokens.groupBy("band", "step").count()
    passed = (counted.withColumn("rank", F.sum("count").over(more_extreme)).withColumn("tests", F.sum("count").over(Window.partitionBy("band")))
              .filter(F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= rate * F.col("rank") / F.col("tests")))
    return {r.band: r.step for r in passed.groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(documents: DataFrame, rate: float = 0.01, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)``, one row for each row of ``documents``.

    ``spans`` has ``start, kind_order, end, kind, text`` in order; places count characters and ``end`` is
    exclusive. Kinds are those of ``PATTERNS``; ``random`` are tokens found by the tests that no other
    span touches, of which a share of about ``rate`` may be ordinary. A NULL text counts as empty.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = [matches(F.col("text"), kind) for kind in PATTERNS if kind != "random"]
    found = documents.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", F.concat(*known).alias("known"), matches(F.col("text"), "random").alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    tested = found.select("id", "known", free.alias("tokens")).selectExpr("id", "known", f"""
        transform(tokens, t -> struct(t AS span, cast(floor(log2(length(t.text))) AS int) AS band,
          cast(floor(-log10(greatest({randomness('t.text')}, 1e-20D)) * {_STEPS}) AS int) AS step)) AS tokens""").checkpoint()
    steps = _thresholds(tested.select(F.explode("tokens").alias("t")).select("t.band", "t.step"), rate)
    least = F.create_map(*(F.lit(x) for pair in {-1: 0, **steps}.items() for x in pair))
    added = F.transform(F.filter("tokens", lambda t: t["step"] >= F.coalesce(F.try_element_at(least, t["band"]), F.lit(1 << 30))), lambda t: t["span"])
    return tested.select(F.col("id").alias(id_column), F.array_sort(F.concat("known", added)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of a kind the column ``spans`` has."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
