"""Quality rules: fixed limits, then robust outlier rejection per language and source.

Each document gets counts of its words, symbols and repetitions. Documents that
pass the fixed limits are compared with their language and source: a minimum
covariance determinant estimate describes the central bulk of the group's
transformed statistics, and documents far from it in Mahalanobis distance go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import bind, read_table, words
from roadcast.sources.workspace import written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP = ["lang", "source"]
FEATURES = ["word_length", "symbols", "repeats", "duplicate_lines"]
# Spread below which a statistic counts as constant: deviations smaller than a few of these never reject.
LEAST_SPREAD = {"word_length": 0.12, "symbols": 0.06, "repeats": 0.25, "duplicate_lines": 0.25}
CORE_SHARE = 0.75
C_STEPS = 3
# Squared distance beyond which a document is an outlier: the 0.999 quantile of chi-squared with four degrees.
MAX_DISTANCE = 18.47


def _repeated_words(tokens: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    windows = F.when(F.size(tokens) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]).alias("h"), i.alias("at"))))

    def positions(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"])
                         | (F.get(ordered, i + 1)["h"] == w["h"]))
        return F.array_sort(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return F.coalesce(bind(bind(F.array_sort(windows), positions), covered), F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null or empty text has no words and counts of zero. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counts = bind(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    duplicate_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (docs.select("doc_id", "lang", "source", counts.alias("counts"),
                        (F.char_length(text) - F.char_length(bare)).cast("long").alias("n_symbols"),
                        duplicate_lines.cast("long").alias("n_dup_lines"))
            .select("doc_id", *GROUP, "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines",
                    "counts.n_repeat_words"))


def _transformed(stats: DataFrame) -> DataFrame:
    """The statistics on scales where clean text is roughly symmetric."""
    share = lambda count, of: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(count) / F.greatest(F.col(of), F.lit(1)))))
    return (stats.withColumn("word_length", F.log(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)) + 1))
            .withColumn("symbols", share("n_symbols", "word_chars"))
            .withColumn("repeats", share("n_repeat_words", "n_words"))
            .withColumn("duplicate_lines", share("n_dup_lines", "n_words")))


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, floors on the spread included."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    found = rows.groupBy(*GROUP).agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[F.coalesce(F.covar_pop(FEATURES[i], FEATURES[j]), F.lit(0.0)).alias(f"c_{i}{j}") for i, j in pairs])
    for i, j in pairs:
        rest = F.col(f"c_{i}{j}") + (F.lit(LEAST_SPREAD[FEATURES[i]] ** 2) if i == j else F.lit(0.0))
        for k in range(j):
            rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
        found = found.withColumn(f"l_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}{j}"))
    return found.select(*GROUP, *[f"m_{f}" for f in FEATURES], *[f"l_{i}{j}" for i, j in pairs])


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows joined with their group's values; null languages and sources form groups of their own."""
    g = groups.withColumnsRenamed({name: f"of_{name}" for name in GROUP})
    on = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in GROUP]
    return rows.join(g, on, "left").drop(*[f"of_{name}" for name in GROUP])


def _distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's centre."""
    near = _with_group(rows, moments)
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m_{f}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}{k}") * F.col(f"z_{k}")
        near = near.withColumn(f"z_{i}", rest / F.col(f"l_{i}{i}"))
    distance = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(FEATURES))), F.col("z_0") * F.col("z_0"))
    return near.withColumn("distance", distance).select(*rows.columns, "distance")


def core_estimate(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate per group, from a deterministic start.

    The first core is the share of rows nearest to the group's medians. Each
    concentration step estimates mean and covariance from the core and takes
    the nearest rows as the next core, which never raises the determinant.
    """
    medians = rows.groupBy(*GROUP).agg(*[F.percentile_approx(f, 0.5).alias(f"d_{f}") for f in FEATURES])
    first = sum((F.pow((F.col(f) - F.col(f"d_{f}")) / LEAST_SPREAD[f], 2) for f in FEATURES), F.lit(0.0))
    ranked = _with_group(rows, medians).withColumn("distance", first).select(*rows.columns, "distance")
    for step in range(C_STEPS):
        limit = ranked.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = _with_group(ranked, limit).where(F.col("distance") <= F.col("limit"))
        moments = written(_moments(core), "quality-moments")
        if step < C_STEPS - 1:
            ranked = _distance(rows, moments)
    return moments


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed, the distance from its group's core, and kept.

    A null or empty text fails the fixed limits. Documents that fail them take
    no part in the estimates.
    """
    stats = written(text_statistics(docs), "quality-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = _transformed(stats.withColumn("base_failed", failed))
    moments = core_estimate(judged.where(~F.col("base_failed")).select(*GROUP, *FEATURES))
    return _distance(judged, moments).select(
        "doc_id", *GROUP, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return quality_verdicts(read_table(spark, data_dir, "documents")).drop(*GROUP)
