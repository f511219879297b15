"""Quality rules: repetition and length, and how far a text is from its language.

Two histograms describe a text: its characters by class, and how often it uses the
most common words of its language, which are counted over the whole corpus. Each
language's reference is the sum of the histograms of all its texts that pass the plain
rules. Texts without a language or in a rare one are compared by characters alone, with
the sum over all texts. A text is rejected when its Jensen-Shannon distance to the
reference is too large. Texts below a minimum length are not judged this way, as their
histograms are mostly chance.

Everything runs as SQL functions; a text's own measures are taken in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import BLANK
from shoplake.session import cut_lineage

#: How many of a language's most common words a text is compared by.
COMMON_WORDS = 20
#: A language with at least one in so many texts has references of its own.
TEXTS_OF_LANGUAGE = 1000
#: Character classes; what is in none of them forms one more class.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"\s", r"[.,;:'()-]")

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A text is compared by characters from so many of them on, and by words likewise.
MIN_CHARACTERS_COMPARED = 200
MIN_WORDS_COMPARED = 60
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.34


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            twin = lambda x, i: ((i > 0) & (F.get(p, i - 1)["h"] == x["h"])) | F.coalesce(
                F.get(p, i + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(p, twin), lambda x: x["i"]))

        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last"))
        return _let(pairs, lambda p: F.aggregate(
            starts(p), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), step)["n"])

    n = F.size(words)
    pairs_of_words = F.zip_with(F.slice(words, F.lit(1), F.greatest(n - 1, F.lit(0))),
                                F.slice(words, F.lit(2), F.greatest(n - 1, F.lit(0))),
                                lambda a, b: F.xxhash64(a, b))
    # Pairs 0, 2 and 3 places on cover the five words from here.
    windows = _let(pairs_of_words, lambda two: F.transform(
        F.slice(two, F.lit(1), F.greatest(F.size(two) - WINDOW + 2, F.lit(0))),
        lambda pair, i: F.xxhash64(pair, F.get(two, i + 2), F.get(two, i + 3))))
    return _let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _words(content: Column) -> Column:
    return F.array_remove(F.split(content, BLANK + "+"), "")


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, listed): the most common words of every language that is not rare.

    Words are counted over all texts as they are written. There are at most
    ``TEXTS_OF_LANGUAGE`` rows.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    texts = docs.agg(F.count("*")).first()[0]
    frequent = (docs.where("lang != ''").groupBy("lang").agg(F.count("*").alias("texts"))
                .where(F.col("texts") * TEXTS_OF_LANGUAGE >= texts).select("lang"))
    counts = docs.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    return top.join(frequent, "lang").groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("listed"))


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Two columns for each row: ``row``, all of its columns, and ``measures``, what was found.

    ``measures`` is a struct of counts and histograms. A null text counts as empty; the
    usage of common words is null for rare languages and without one.
    """
    listed = F.broadcast(cut_lineage(common_words(docs, text, lang)))
    content = F.coalesce(F.col(text), F.lit(""))
    without = lambda value, pattern: F.regexp_replace(value, pattern, "")
    # Most characters are small letters: all other classes are counted in what is left.
    read = docs.select(
        F.struct("*").alias("row"), content.alias("content"), F.col(lang).alias("lang"),
        _words(content).alias("words"),
        without(content, CHARACTER_CLASSES[0] + "+").alias("left")).join(listed, "lang", "left")
    content, words, left = F.col("content"), F.col("words"), F.col("left")
    count = lambda pattern: F.length(left) - F.length(without(left, pattern))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    small = F.length(content) - F.length(left)
    classes = [small, *[count(c + "+") for c in CHARACTER_CLASSES[1:]]]

    usage = F.when(F.col("listed").isNotNull(), _let(
        F.filter(words, lambda w: F.array_contains(F.col("listed"), w)), lambda found: F.concat(
            F.transform("listed", lambda w: F.size(found) - F.size(F.array_remove(found, w))),
            F.array(F.size(words) - F.size(found)))))
    return read.select("row", F.struct(
        "lang",
        F.size(words).cast("long").alias("n_words"),
        (F.length(content) - count(BLANK + "+")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.array(*classes, F.length(content) - reduce(lambda a, b: a + b, classes)).alias("characters"),
        usage.alias("usage")).alias("measures"))


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms with the same bins."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    share = lambda a: _let(total(a), lambda n: F.transform(a, lambda x: x / n))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    divergence = F.zip_with(share(counts), share(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(total(divergence) / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """The summed histograms of texts that pass the plain rules: for each language that is
    not rare, and for all texts under an empty name."""
    sums = lambda name, bins: F.array(*[F.sum(F.get(f"measures.{name}", F.lit(i))).cast("double")
                                        for i in range(bins)])
    names = F.explode(F.array_compact(F.array(_reference(), F.lit("")))).alias("reference_lang")
    sums = measured.where(~_fails_plain_rules()).select(names, "measures").groupBy("reference_lang").agg(
        sums("characters", len(CHARACTER_CLASSES) + 1).alias("reference_characters"),
        sums("usage", COMMON_WORDS + 1).alias("reference_usage"))
    # Languages may have fewer different words.
    return sums.withColumn("reference_usage", F.array_compact("reference_usage"))


def _reference() -> Column:
    """The language a text is compared with, or null for all texts."""
    return F.when(F.col("measures.usage").isNotNull(), F.col("measures.lang"))


def _fails_plain_rules() -> Column:
    n = F.col("measures.n_words")
    return (n < MIN_WORDS) | (100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, both distances and ``kept`` to measured texts.

    ``measured`` is read twice, so it should be a written table. Texts without a
    language or in a rare one have no word distance, and texts below the minimum lengths
    have neither. Repeated rows are judged alike and all count in the references.
    """
    references = F.broadcast(language_references(measured))  # at most TEXTS_OF_LANGUAGE rows and one
    m = F.col("measures")
    characters = F.when(m["word_chars"] >= MIN_CHARACTERS_COMPARED,
                        _distance(m["characters"], F.col("reference_characters")))
    usage = F.when((m["n_words"] >= MIN_WORDS_COMPARED) & m["usage"].isNotNull(),
                   _distance(m["usage"], F.col("reference_usage")))
    near = (F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return (measured.join(references, F.coalesce(_reference(), F.lit("")) == F.col("reference_lang"), "left")
            .withColumns({"base_failed": _fails_plain_rules(), "character_distance": characters,
                          "word_distance": usage})
            .withColumn("kept", ~F.col("base_failed") & near)
            .drop("reference_lang", "reference_characters", "reference_usage"))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, distances, ``base_failed`` and ``kept``."""
    measured = cut_lineage(measure(docs.select("doc_id", "text", "lang"))
                           .select(F.struct("row.doc_id").alias("row"), "measures"))
    return judge(measured).select(
        "row.doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols",
                                                  "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "character_distance", "word_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    return judge(cut_lineage(measure(docs))).where("kept").select("row.*")
