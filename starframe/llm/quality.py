"""Quality rules whose limits adapt to each language and source.

Each document's word statistics are compared with limits drawn from quantile
sketches of its own group, so that markup-heavy or terse sources are judged
by their own kind. Sketches are built per language and source and merged into
one per language. The limits of a source lie between its own and those of its
language, the closer to its own the more documents it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

#: The limits of a language weigh as much as so many documents of a source.
LANGUAGE_WEIGHT = 100
#: A limit lies so many times the distance from median to upper quartile beyond the median.
REACH = 3.0
#: The rates that are limited, with the least distance assumed, for groups in which it hardly varies.
RATES = {"symbol_rate": 0.05, "repeat_rate": 0.1, "dup_line_rate": 0.2, "word_length": 1.0}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))

        def places(p: Column) -> Column:
            same = lambda x, i: ((i > 0) & (F.get(p, i - 1)["run"] == x["run"])) | (
                F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False))
            )
            return F.transform(F.filter(p, same), lambda x: x["at"])

        spread = F.flatten(F.transform(_with(placed, places), lambda at: F.array(at, at + 1, at + 2)))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.size(F.array_distinct(spread))).otherwise(0)

    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) >= 4, _with(runs, covered)).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``measures`` of whole-text counts; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def lines(own: Column) -> Column:
        return F.struct(
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        )

    return docs.withColumn(
        "measures",
        F.struct(
            _with(F.array_remove(F.split(text, SPACE), ""), counts).alias("words"),
            _with(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lines).alias("lines"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        ),
    )


def rates(measured: DataFrame) -> DataFrame:
    """``measured`` with flat counts, the limited rates and the verdict of the fixed base rule."""
    m = F.col("measures")
    flat = measured.withColumns(
        {c: m["words"][c] for c in ("n_words", "word_chars", "n_repeat_words")}
        | {"n_symbols": m["n_symbols"], "n_dup_lines": m["lines"]["n_dup_lines"], "n_lines": m["lines"]["n_lines"]}
    ).drop("measures")
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("n_words")), F.lit(0.0))
    return flat.withColumns(
        {
            "symbol_rate": per_word("n_symbols"),
            "repeat_rate": per_word("n_repeat_words"),
            "word_length": per_word("word_chars"),
            "dup_line_rate": F.coalesce(F.try_divide(F.col("n_dup_lines").cast("double"), F.col("n_lines")), F.lit(0.0)),
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )


def adaptive_limits(rated: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(_lang, _source, limit_<rate>...)``: the upper limit of every rate for each language and source.

    Only documents that pass the base rule count. Sketches per language and
    source are merged per language, and both limits are averaged by weight.
    """
    own = (
        rated.filter(~F.col("base_failed"))
        .groupBy(F.coalesce(lang_col, F.lit("")).alias("_lang"), F.coalesce(source_col, F.lit("")).alias("_source"))
        .agg(F.count(F.lit(1)).alias("_docs"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES])
    )
    whole = own.groupBy("_lang").agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATES])

    def reached(sketch: str, rate: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return middle + REACH * F.greatest(high - middle, F.lit(RATES[rate]))

    def limit(rate: str) -> Column:
        both = F.col("_docs") * reached(rate, rate) + LANGUAGE_WEIGHT * reached(f"all_{rate}", rate)
        return (both / (F.col("_docs") + LANGUAGE_WEIGHT)).alias(f"limit_{rate}")

    return own.join(whole, "_lang").select("_lang", "_source", *[limit(r) for r in RATES])


def judge(rated: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``rated`` with ``kept``: within every limit of its language and source, and not failed by the base rule.

    Null languages and sources form groups of their own. Repeated rows get
    the same verdict.
    """
    keyed = rated.withColumns({"_lang": F.coalesce(lang_col, F.lit("")), "_source": F.coalesce(source_col, F.lit(""))})
    within = F.lit(True)
    for rate in RATES:
        within = within & (F.col(rate) <= F.col(f"limit_{rate}"))
    judged = keyed.join(limits, ["_lang", "_source"], "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    )
    return judged.drop("_lang", "_source", *[f"limit_{r}" for r in RATES])
